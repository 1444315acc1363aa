SELECT utm_campaign AS tag, n_rows FROM (${rows_per_tag}) WHERE ${decoded_tag} IS NULL
