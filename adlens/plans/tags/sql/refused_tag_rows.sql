SELECT media_source, ad_date, spend, utm_campaign
FROM (${tagged_rows})
WHERE regexp_matches(utm_campaign, '%00|%[89a-f][0-9a-f]')
