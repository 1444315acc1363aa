SELECT campaign_name, adset_name,
       sum(spend)::BIGINT AS adset_spend, sum(value)::BIGINT AS adset_value,
       adset_value / nullif(adset_spend, 0) - 1 AS adset_romi
FROM (${named_feed})
GROUP BY campaign_name, adset_name
