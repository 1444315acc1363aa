SELECT ad_date, campaign_id, spend, clicks, spend // clicks AS cpc
FROM facebook_ads_basic_daily
WHERE clicks > 0
