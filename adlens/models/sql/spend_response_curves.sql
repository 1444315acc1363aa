SELECT campaign_id, count(*) AS n_days,
       regr_intercept(ln(total_clicks), ln(total_spend)) AS intercept,
       regr_slope(ln(total_clicks), ln(total_spend)) AS elasticity,
       regr_r2(ln(total_clicks), ln(total_spend)) AS r_squared
FROM (${campaign_days})
WHERE total_spend > 0 AND total_clicks > 0
GROUP BY campaign_id
HAVING n_days >= 10 AND count(DISTINCT total_spend) > 1 AND count(DISTINCT total_clicks) > 1
