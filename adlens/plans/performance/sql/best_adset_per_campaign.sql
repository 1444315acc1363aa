SELECT campaign_name, (sum(adset_spend) OVER campaign)::BIGINT AS campaign_spend,
       count(*) OVER campaign AS n_adsets, adset_name, adset_spend, adset_value, adset_romi
FROM (${adset_returns})
WHERE campaign_name IS NOT NULL
WINDOW campaign AS (PARTITION BY campaign_name)
QUALIFY campaign_spend > 500000
    AND row_number() OVER (campaign ORDER BY adset_romi DESC NULLS FIRST, adset_name) = 1
