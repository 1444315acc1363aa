${daily_source_totals}
