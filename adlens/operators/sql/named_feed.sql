SELECT 'fb' AS media_source, * EXCLUDE (campaign_id, adset_id)
FROM facebook_ads_basic_daily
JOIN facebook_campaign USING (campaign_id)
JOIN facebook_adset USING (adset_id)
UNION ALL BY NAME
SELECT 'google' AS media_source, * FROM google_ads_basic_daily
