sum(COLUMNS('^(spend|impressions|clicks|value)'))::BIGINT AS "\1_total"
