SELECT *, ${kpis} FROM (${sum_by})
