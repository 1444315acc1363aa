SELECT ad_date, campaign_id AS campaign, spend, value, value - spend AS net_value
FROM facebook_ads_basic_daily
