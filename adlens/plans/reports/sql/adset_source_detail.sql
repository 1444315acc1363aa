SELECT ad_date, media_source AS media_sourse, campaign_name, adset_name, reach, leads,
       url_parameters, ${sums}
FROM (${named_feed_with_unmatched})
GROUP BY ALL
ORDER BY ad_date
