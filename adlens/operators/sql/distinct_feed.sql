SELECT DISTINCT * EXCLUDE (media_source) FROM (${cleaned_feed})
