SELECT media_source, ad_date,
       ifnull(campaign_name, 'Unknown Campaign') AS campaign_name,
       ifnull(adset_name, 'Unknown Adset') AS adset_name,
       ifnull(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0),
       ${tag} AS utm_campaign
FROM (${named_feed})
