SELECT ad_date, spend, clicks, ${whole_cpc} AS sp_cl
FROM facebook_ads_basic_daily
ORDER BY ad_date DESC NULLS FIRST, spend, clicks
LIMIT 10
