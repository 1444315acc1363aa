sum(spend)::BIGINT AS total_spend,
sum(impressions)::BIGINT AS total_impressions,
sum(clicks)::BIGINT AS total_clicks,
sum(value)::BIGINT AS total_value
