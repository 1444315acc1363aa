SELECT media_source, ad_date, campaign, adset, spend, impressions, clicks, value,
       spend / nullif(clicks, 0) AS cpc, spend / nullif(impressions, 0) * 1000 AS cpm,
       clicks / nullif(impressions, 0) * 100 AS ctr, value / nullif(spend, 0) - 1 AS romi,
       ${whole_cpc} AS cpc_whole
FROM (${both_platforms})
