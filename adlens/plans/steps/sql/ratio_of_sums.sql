SELECT campaign_name, sum(spend)::BIGINT AS total_spend, sum(value)::BIGINT AS total_value,
       total_value / nullif(total_spend, 0) - 1 AS romi
FROM (${named_feed})
GROUP BY campaign_name
