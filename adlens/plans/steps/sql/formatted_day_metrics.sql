WITH totals AS (
    SELECT ad_date, campaign_id, ifnull(COLUMNS('^total_'), 0),
           ifnull(COLUMNS('^total_(.*)'), 0) AS "\1_total"
    FROM (${sum_by})
)
SELECT *, ${formatted_kpis} FROM totals
