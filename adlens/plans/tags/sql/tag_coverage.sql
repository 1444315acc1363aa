WITH totals AS (
    SELECT ${first_of_month} AS ad_month, media_source,
           CASE WHEN coalesce(url_parameters, '') = '' THEN 'no_parameters'
                WHEN NOT regexp_matches(url_parameters, 'utm_campaign=[^&]') THEN 'no_tag'
                WHEN utm_campaign IS NULL THEN 'nan'
                WHEN ${decoded_tag} IS NULL THEN 'undecodable'
                ELSE 'ok' END AS status,
           count(*) AS n_rows, coalesce(sum(spend), 0)::BIGINT AS total_spend
    FROM (${tagged_rows})
    GROUP BY ALL
)
SELECT *, total_spend / nullif(sum(total_spend) OVER platform_month, 0) AS spend_share
FROM totals
WINDOW platform_month AS (PARTITION BY ad_month, media_source)
