WITH ${ids_and_entries},
listed AS (SELECT id_kind, id_value, min(name) AS listed_name FROM entries GROUP BY ALL)
SELECT id_kind, id_value, listed_name, count(uses.id_value) AS n_rows,
       coalesce(sum(value), 0)::BIGINT AS total_value
FROM listed LEFT JOIN uses USING (id_kind, id_value)
GROUP BY ALL
HAVING count(*) FILTER (spend > 0) = 0
