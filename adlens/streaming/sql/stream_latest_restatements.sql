SELECT ad_date, campaign_id, adset_id, url_parameters, restatement_id, restated_at, withdrawn,
       spend, impressions, reach, clicks, leads, value
FROM (${latest_versions})
