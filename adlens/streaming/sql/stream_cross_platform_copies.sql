WITH spending AS (SELECT * FROM (${cleaned_feed}) WHERE spend > 0)
SELECT * EXCLUDE (media_source) FROM spending WHERE media_source = 'fb'
INTERSECT
SELECT * EXCLUDE (media_source) FROM spending WHERE media_source = 'google'
