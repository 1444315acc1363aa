SELECT *, 'google' AS media_source FROM google_ads_basic_daily
