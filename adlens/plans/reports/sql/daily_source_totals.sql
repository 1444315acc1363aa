SELECT ad_date, if(media_source = 'fb', 'Fb Ads', 'Goggle Ads') AS media_sourse, ${sums}
FROM (${both_platforms})
GROUP BY ALL
ORDER BY ad_date, media_sourse
