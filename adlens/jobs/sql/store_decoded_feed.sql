SELECT *, ${decoded_tag} AS decoded_utm_campaign FROM (${distinct_feed})
