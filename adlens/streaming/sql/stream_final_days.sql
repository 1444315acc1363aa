WITH issued AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(restated_at))::DATE AS issued_on
    FROM facebook_ads_restated
    WHERE ad_date IS NOT NULL
), latest AS (
    WITH facebook_ads_restated AS (FROM issued WHERE issued_on - ad_date <= 28)
    ${latest_versions}
), standing AS (
    SELECT ad_date, spend, value
    FROM facebook_ads_basic_daily fact ANTI JOIN latest ON ${same_row_key}
    UNION ALL
    SELECT ad_date, spend, value FROM latest WHERE NOT withdrawn
), totals AS (
    SELECT ad_date, count(*) AS n_rows, sum(spend) AS spend, sum(value) AS value
    FROM standing
    GROUP BY ad_date
), overdue AS (
    SELECT ad_date, count(*) AS n_overdue FROM issued WHERE issued_on - ad_date > 28 GROUP BY ALL
)
SELECT ad_date, ifnull(n_rows, 0) AS n_rows, ifnull(spend, 0)::BIGINT AS total_spend,
       ifnull(value, 0)::BIGINT AS total_value, ifnull(n_overdue, 0) AS n_overdue
FROM (SELECT ad_date FROM facebook_ads_basic_daily UNION SELECT ad_date FROM issued)
LEFT JOIN totals USING (ad_date)
LEFT JOIN overdue USING (ad_date)
WHERE (SELECT max(issued_on) FROM issued) - ad_date > 56
