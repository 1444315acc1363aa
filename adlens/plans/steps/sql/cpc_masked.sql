SELECT ad_date, campaign_id, spend, clicks, ${whole_cpc} AS cpc FROM facebook_ads_basic_daily
