SELECT campaign_id, sum(spend)::BIGINT AS total_spend, sum(value)::BIGINT AS total_value,
       total_value / total_spend - 1 AS romi
FROM facebook_ads_basic_daily
GROUP BY campaign_id
HAVING total_spend > 500000
