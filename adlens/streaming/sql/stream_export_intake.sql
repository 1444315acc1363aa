SELECT file_name, count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'rejected') AS n_rejected,
       coalesce(sum(spend) FILTER (outcome = 'loaded'), 0)::BIGINT AS loaded_spend
FROM (${parsed_lines})
GROUP BY file_name
