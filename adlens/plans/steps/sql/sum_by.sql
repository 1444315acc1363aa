SELECT ad_date, campaign_id, ${sums} FROM facebook_ads_basic_daily GROUP BY ALL
