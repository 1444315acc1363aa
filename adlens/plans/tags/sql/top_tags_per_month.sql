SELECT ad_month,
       row_number() OVER (PARTITION BY ad_month ORDER BY value_total DESC, utm_campaign) AS place,
       utm_campaign, spend_total, value_total, value_total / nullif(spend_total, 0) - 1 AS romi
FROM (${tag_month_totals})
WHERE ad_month IS NOT NULL AND utm_campaign IS NOT NULL
QUALIFY place <= 10
