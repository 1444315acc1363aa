SELECT ad_date, campaign_name, adset_name,
       sum(COLUMNS('^(spend|impressions|reach|clicks|leads|value)'))::BIGINT AS "\1_total",
       utm_campaign
FROM (${distinct_feed})
GROUP BY ALL
