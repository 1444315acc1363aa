WITH versions AS (
    SELECT ${first_of_month} AS ad_month, spend, value, withdrawn,
           make_timestamp(epoch_us(valid_from))::DATE AS issued_on,
           make_timestamp(epoch_us(valid_to))::DATE AS ended_on
    FROM (${build_row_history})
), standing AS (
    SELECT days.ad_month, as_of, count(withdrawn) AS n_rows,
           ifnull(sum(spend), 0)::BIGINT AS total_spend, ifnull(sum(value), 0)::BIGINT AS total_value
    FROM (SELECT DISTINCT ad_month, issued_on AS as_of FROM versions) days
    LEFT JOIN versions
      ON days.ad_month IS NOT DISTINCT FROM versions.ad_month AND NOT withdrawn
         AND (issued_on IS NULL OR issued_on <= as_of) AND ifnull(ended_on > as_of, true)
    GROUP BY ALL
)
SELECT *, total_spend - lag(total_spend, 1, 0) OVER so_far AS spend_change,
       total_value - lag(total_value, 1, 0) OVER so_far AS value_change,
       total_value / nullif(total_spend, 0) - 1 AS romi
FROM standing
WINDOW so_far AS (PARTITION BY ad_month ORDER BY as_of NULLS FIRST)
