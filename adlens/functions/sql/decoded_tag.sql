CASE WHEN NOT contains(try(url_decode(utm_campaign)), chr(0)) THEN try(url_decode(utm_campaign)) END
