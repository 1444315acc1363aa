WITH days AS (${campaign_days})
SELECT today.campaign_id, today.ad_date, today.total_spend, count(*) AS history_days,
       avg(past.total_spend) AS history_mean,
       (today.total_spend - history_mean) / stddev_samp(past.total_spend) AS z_score
FROM days today
JOIN days past
    ON past.campaign_id = today.campaign_id AND today.ad_date - past.ad_date BETWEEN 1 AND 28
GROUP BY today.campaign_id, today.ad_date, today.total_spend
HAVING history_days >= 7 AND min(past.total_spend) < max(past.total_spend) AND abs(z_score) > 3
