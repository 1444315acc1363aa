WITH ${ids_and_entries},
repeated AS (
    SELECT id_kind, id_value, count(*) AS n_entries, count(DISTINCT [name]) AS n_names
    FROM entries GROUP BY ALL HAVING count(*) > 1
)
SELECT id_kind, id_value, n_entries, n_names, count(uses.id_value) AS fact_rows,
       (coalesce(sum(spend), 0) * (n_entries - 1))::BIGINT AS extra_spend
FROM repeated LEFT JOIN uses USING (id_kind, id_value)
GROUP BY id_kind, id_value, n_entries, n_names
