nullif(nullif(lower(regexp_extract(url_parameters, 'utm_campaign=([^&]+)', 1)), ''), 'nan')
