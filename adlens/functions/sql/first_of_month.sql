date_trunc('month', ad_date)::DATE
