WITH smoothed AS (
    SELECT campaign_id, ad_date, count(*) OVER week AS window_days,
           (sum(COLUMNS('^total_')) OVER week)::BIGINT
    FROM (${campaign_days})
    WINDOW week AS (PARTITION BY campaign_id ORDER BY ad_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT *, ${kpis} FROM smoothed
