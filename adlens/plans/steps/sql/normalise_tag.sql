SELECT * EXCLUDE (url_parameters), ${tag} AS utm_campaign FROM (${extract_tag})
