SELECT *, ${formatted_kpis} FROM (${tag_day_totals})
