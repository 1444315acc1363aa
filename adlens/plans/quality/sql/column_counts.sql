[
    count(*),
    count(COLUMNS(*)),
    count(CASE WHEN COLUMNS(*)::VARCHAR = '0' THEN 1 END),
    count(CASE WHEN COLUMNS(*)::VARCHAR LIKE '-%' THEN 1 END),
    count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END)
]
