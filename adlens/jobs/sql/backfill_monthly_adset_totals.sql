SELECT ${first_of_month} AS ad_month, media_source, campaign_name, adset_name,
       count(*) AS n_rows, ${sums}
FROM (${named_feed_with_unmatched})
GROUP BY ALL
