SELECT media_source, ad_date, campaign, adset, url_parameters,
       nullif(regexp_extract(url_parameters, 'utm_campaign=([^&]+)', 1), '') AS raw_tag
FROM (${both_platforms})
