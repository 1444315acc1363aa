SELECT media_source, ad_date, campaign, adset, spend, ${first_of_month} AS ad_month
FROM (${both_platforms})
