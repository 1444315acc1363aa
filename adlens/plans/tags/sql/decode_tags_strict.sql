SELECT media_source, ad_date, spend, utm_campaign,
       try(url_decode(utm_campaign)) AS decoded_utm_campaign
FROM (${tagged_rows})
WHERE utm_campaign IS NULL OR NOT regexp_matches(utm_campaign, '%00|%[89a-f][0-9a-f]')
