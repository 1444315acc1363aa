coalesce(sum(spend), 0)::BIGINT AS total_spend,
coalesce(sum(impressions), 0)::BIGINT AS total_impressions,
coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
coalesce(sum(value), 0)::BIGINT AS total_value
