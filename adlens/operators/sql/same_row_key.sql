fact.ad_date IS NOT DISTINCT FROM latest.ad_date
AND fact.campaign_id IS NOT DISTINCT FROM latest.campaign_id
AND fact.adset_id IS NOT DISTINCT FROM latest.adset_id
AND fact.url_parameters IS NOT DISTINCT FROM latest.url_parameters
