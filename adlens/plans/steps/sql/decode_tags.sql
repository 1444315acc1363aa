SELECT media_source, ad_date, campaign, adset, utm_campaign,
       ${decoded_tag} AS decoded_utm_campaign
FROM (${tagged_rows})
