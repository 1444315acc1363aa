SELECT ad_date, campaign_id, ${sums}, ${kpis}
FROM facebook_ads_basic_daily
GROUP BY ad_date, campaign_id
HAVING sum(spend) > 0 AND sum(impressions) > 0 AND sum(clicks) > 0 AND sum(value) > 0
