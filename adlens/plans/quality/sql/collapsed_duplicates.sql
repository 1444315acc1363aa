WITH copies AS (
    SELECT * EXCLUDE (media_source), count(*) FILTER (media_source = 'fb') AS fb_rows,
           count(*) FILTER (media_source = 'google') AS google_rows
    FROM (${cleaned_feed})
    GROUP BY ALL
)
SELECT *, spend * (fb_rows + google_rows - 1) AS lost_spend
FROM copies
WHERE fb_rows + google_rows > 1
