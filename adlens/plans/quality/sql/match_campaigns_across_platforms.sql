WITH names AS (
    SELECT DISTINCT 'fb' AS platform, campaign_name AS name FROM facebook_campaign
    UNION ALL
    SELECT DISTINCT 'google', campaign_name
    FROM google_ads_basic_daily ANTI JOIN facebook_campaign USING (campaign_name)
),
words AS (
    SELECT platform, name, len(found) AS n_words, unnest(found) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(name), '[\pL\pN]+')) AS found FROM names)
),
scored AS (
    SELECT google.name AS google_name, fb.name AS fb_name,
           count(*) / (google.n_words + fb.n_words - count(*)) AS similarity
    FROM words google JOIN words fb USING (word)
    WHERE google.platform = 'google' AND fb.platform = 'fb'
    GROUP BY google.name, fb.name, google.n_words, fb.n_words
)
SELECT * FROM scored
WHERE similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY google_name ORDER BY similarity DESC, fb_name) = 1
