WITH settled AS (
    SELECT *, make_timestamp(epoch_us(restated_at))::DATE - ad_date AS days
    FROM (${latest_versions})
    WHERE ad_date IS NOT NULL
)
SELECT ${first_of_month} AS ad_month, count(*) AS n_keys,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       quantile_cont(days, 0.5) AS days_p50, quantile_cont(days, 0.95) AS days_p95,
       max(days) AS days_max
FROM settled
GROUP BY ALL
