WITH active AS (
    SELECT adset_id, ad_date, sum(spend) AS day_spend, coalesce(sum(value), 0) AS day_value,
           ad_date - lag(ad_date) OVER (PARTITION BY adset_id ORDER BY ad_date) - 1 AS gap
    FROM facebook_ads_basic_daily
    WHERE adset_id IS NOT NULL AND ad_date IS NOT NULL
    GROUP BY adset_id, ad_date
    HAVING sum(spend) > 0
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY adset_id ORDER BY ad_date) AS flight
    FROM active
)
SELECT adset_id, min(ad_date) AS start_date, max(ad_date) AS end_date, count(*) AS n_days,
       sum(day_spend)::BIGINT AS total_spend, sum(day_value)::BIGINT AS total_value,
       total_value / total_spend - 1 AS romi, nullif(max(gap), 0) AS pause_days
FROM numbered
GROUP BY adset_id, flight
