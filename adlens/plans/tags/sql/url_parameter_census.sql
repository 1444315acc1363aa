WITH numbered AS (SELECT *, row_number() OVER () AS row_id FROM (${both_platforms})),
pieces AS (SELECT *, unnest(string_split(url_parameters, '&')) AS piece FROM numbered),
uses AS (
    SELECT media_source, spend, split_part(piece, '=', 1) AS parameter_name,
           substr(piece, length(parameter_name) + 2) AS text,
           row_number() OVER (PARTITION BY row_id, parameter_name) = 1 AS is_first
    FROM pieces
    WHERE piece <> ''
)
SELECT media_source, parameter_name, count(*) AS n_uses, count(*) FILTER (text = '') AS n_empty,
       count(DISTINCT nullif(text, '')) AS n_values, count(*) FILTER (is_first) AS n_rows,
       coalesce(sum(spend) FILTER (is_first), 0)::BIGINT AS total_spend
FROM uses
GROUP BY ALL
