SELECT CASE grouping(media_source, campaign_name, adset_name)
           WHEN 0 THEN 'adset' WHEN 1 THEN 'campaign' WHEN 3 THEN 'platform' ELSE 'all'
       END AS grain,
       media_source, campaign_name, adset_name, ${sums_or_zero}, ${kpis}
FROM (${named_feed_with_unmatched})
GROUP BY ROLLUP (media_source, campaign_name, adset_name)
HAVING count(*) > 0
