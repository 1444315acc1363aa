SELECT *, ${decoded_tag} AS decoded_utm_campaign, ${formatted_kpis} FROM (${tag_day_totals})
