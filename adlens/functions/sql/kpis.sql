total_spend / nullif(total_clicks, 0) AS cpc,
1000 * total_spend::DOUBLE / nullif(total_impressions, 0) AS cpm,
100 * total_clicks::DOUBLE / nullif(total_impressions, 0) AS ctr,
total_value / nullif(total_spend, 0) - 1 AS romi
