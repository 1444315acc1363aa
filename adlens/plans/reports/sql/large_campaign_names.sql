SELECT campaign_name, sum(spend)::BIGINT AS total_spend, sum(value)::BIGINT AS total_value,
       total_value / total_spend - 1 AS romi
FROM (${named_feed})
GROUP BY campaign_name
HAVING total_spend > 500000
