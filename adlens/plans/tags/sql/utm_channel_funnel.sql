WITH captures AS (
    SELECT *, regexp_extract(url_parameters, 'utm_source=([^&]+)', 1) AS utm_source,
           regexp_extract(url_parameters, 'utm_medium=([^&]+)', 1) AS utm_medium
    FROM (${both_platforms})
),
totals AS (
    SELECT media_source, nullif(nullif(lower(COLUMNS('^utm_')), ''), 'nan'),
           coalesce(sum(COLUMNS('^(spend|impressions|clicks|leads|value)')), 0)::BIGINT
               AS "total_\1"
    FROM captures
    GROUP BY ALL
)
SELECT *, 100 * total_clicks / nullif(total_impressions, 0) AS ctr,
       100 * total_leads / nullif(total_clicks, 0) AS lead_rate,
       total_spend / nullif(total_leads, 0) AS cost_per_lead,
       total_value / nullif(total_spend, 0) - 1 AS romi
FROM totals
