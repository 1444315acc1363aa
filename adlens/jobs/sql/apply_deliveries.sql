WITH old AS (${tag_day_totals}),
corrected_facebook AS (SELECT * EXCLUDE (restatement_id) FROM (${upsert_restated_rows})),
corrected_google AS (
    SELECT * FROM google_ads_basic_daily
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id) FROM (${load_google_export})
),
new AS (
    WITH facebook_ads_basic_daily AS (FROM corrected_facebook),
         google_ads_basic_daily AS (FROM corrected_google)
    ${tag_day_totals}
),
compared AS (
    SELECT ad_date, campaign_name, adset_name, utm_campaign,
           any_value(totals) FILTER (NOT is_new) AS was, any_value(totals) FILTER (is_new) AS now
    FROM (
        SELECT *, struct_pack(*COLUMNS('_total')) AS totals
        FROM (SELECT *, false AS is_new FROM old UNION ALL SELECT *, true FROM new)
    )
    GROUP BY ALL
)
SELECT ad_date, campaign_name, adset_name, utm_campaign,
       CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update'
       END AS change_type,
       unnest(now),
       ifnull(now.spend_total, 0) - ifnull(was.spend_total, 0) AS spend_change,
       ifnull(now.value_total, 0) - ifnull(was.value_total, 0) AS value_change
FROM compared
WHERE was IS DISTINCT FROM now
