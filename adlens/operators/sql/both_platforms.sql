SELECT 'fb' AS media_source, ad_date, campaign_id AS campaign, adset_id AS adset,
       spend, impressions, reach, clicks, leads, value, url_parameters
FROM facebook_ads_basic_daily
UNION ALL
SELECT 'google', ad_date, campaign_name, adset_name,
       spend, impressions, reach, clicks, leads, value, url_parameters
FROM google_ads_basic_daily
