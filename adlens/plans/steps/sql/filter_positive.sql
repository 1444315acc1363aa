SELECT * FROM facebook_ads_basic_daily WHERE clicks > 0
