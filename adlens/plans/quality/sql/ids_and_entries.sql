uses AS (
    SELECT 'campaign' AS id_kind, campaign_id AS id_value, * FROM facebook_ads_basic_daily
    UNION ALL
    SELECT 'adset', adset_id, * FROM facebook_ads_basic_daily
),
entries (id_kind, id_value, name) AS (
    SELECT 'campaign', * FROM facebook_campaign WHERE campaign_id IS NOT NULL
    UNION ALL
    SELECT 'adset', * FROM facebook_adset WHERE adset_id IS NOT NULL
)
