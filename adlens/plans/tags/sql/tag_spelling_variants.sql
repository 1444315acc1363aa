WITH spellings AS (
    SELECT utm_campaign,
           trim(regexp_replace(lower(${decoded_tag}), '[ +_-]+', '_', 'g'), '_') AS canonical_tag,
           n_rows
    FROM (${rows_per_tag})
)
SELECT *, first(utm_campaign) OVER (variants ORDER BY n_rows DESC, utm_campaign) AS preferred_tag
FROM spellings
WHERE canonical_tag IS NOT NULL
WINDOW variants AS (PARTITION BY canonical_tag)
QUALIFY count(*) OVER variants > 1
