SELECT campaign_id, ad_date, ${sums_or_zero}
FROM facebook_ads_basic_daily
WHERE campaign_id IS NOT NULL AND ad_date IS NOT NULL
GROUP BY campaign_id, ad_date
