SELECT * FROM google_ads_basic_daily
