WITH ${ids_and_entries}
SELECT id_kind, id_value, count(*) AS n_rows, coalesce(sum(spend), 0)::BIGINT AS total_spend,
       min(ad_date) AS first_date, max(ad_date) AS last_date
FROM uses ANTI JOIN entries USING (id_kind, id_value)
GROUP BY ALL
