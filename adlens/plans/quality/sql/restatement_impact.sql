WITH restated AS (
    SELECT latest.restatement_id, latest.ad_date, latest.withdrawn, latest.spend, latest.value,
           count(fact.present) AS old_rows,
           sum(fact.spend) AS old_spend, sum(fact.value) AS old_value
    FROM (${latest_versions}) latest
    LEFT JOIN (SELECT *, true AS present FROM facebook_ads_basic_daily) fact ON ${same_row_key}
    GROUP BY ALL
)
SELECT ${first_of_month} AS ad_month,
       CASE WHEN withdrawn THEN if(old_rows > 0, 'removed', 'none')
            ELSE if(old_rows > 0, 'replaced', 'added') END AS effect,
       count(*) AS n_keys, sum(old_rows)::BIGINT AS rows_before,
       coalesce(sum(old_spend), 0)::BIGINT AS spend_before,
       coalesce(sum(spend) FILTER (NOT withdrawn), 0)::BIGINT AS spend_after,
       coalesce(sum(old_value), 0)::BIGINT AS value_before,
       coalesce(sum(value) FILTER (NOT withdrawn), 0)::BIGINT AS value_after
FROM restated
GROUP BY ALL
