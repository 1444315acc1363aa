SELECT ad_month, decoded_utm_campaign, COLUMNS('_total') FROM (${monthly_tag_kpis})
