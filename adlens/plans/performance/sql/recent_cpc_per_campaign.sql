SELECT campaign_id, row_number() OVER latest AS place, ad_date, spend, clicks,
       spend // clicks AS cpc
FROM facebook_ads_basic_daily
WHERE clicks > 0
WINDOW latest AS (PARTITION BY campaign_id ORDER BY ad_date DESC NULLS FIRST, spend, clicks)
QUALIFY place <= 20
