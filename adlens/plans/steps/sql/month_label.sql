SELECT media_source, ad_date, campaign, adset, spend,
       rpad(strftime(ad_date, '%Y %B'), 14, ' ') AS month_year_str
FROM (${both_platforms})
