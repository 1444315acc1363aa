SELECT * FROM (${both_platforms}) ORDER BY ad_date, media_source, campaign, adset
