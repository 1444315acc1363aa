WITH latest AS (${latest_versions}),
marked_facebook AS (
    SELECT fact.*, true AS was, restatement_id IS NULL AS now,
           'restatement' AS delivery_kind, restatement_id AS delivery_id
    FROM facebook_ads_basic_daily fact LEFT JOIN latest ON ${same_row_key}
    UNION ALL BY NAME
    SELECT * EXCLUDE (restatement_id, restated_at, withdrawn), false AS was, true AS now,
           'restatement' AS delivery_kind, restatement_id AS delivery_id
    FROM latest WHERE NOT withdrawn
),
named AS (
    SELECT * EXCLUDE (campaign_id, adset_id)
    FROM marked_facebook JOIN facebook_campaign USING (campaign_id) JOIN facebook_adset USING (adset_id)
    UNION ALL BY NAME
    SELECT *, true AS was, true AS now FROM google_ads_basic_daily
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id), false AS was, true AS now,
           'export_line' AS delivery_kind, line_id AS delivery_id
    FROM (${load_google_export})
),
cleaned AS (
    SELECT ad_date, ifnull(campaign_name, 'Unknown Campaign') AS campaign_name,
           ifnull(adset_name, 'Unknown Adset') AS adset_name, ${tag} AS utm_campaign,
           ifnull(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0),
           was, now, delivery_kind, delivery_id
    FROM named
),
changed AS (
    SELECT * FROM cleaned
    WINDOW copies AS (
        PARTITION BY ad_date, campaign_name, adset_name, utm_campaign,
                     spend, impressions, reach, clicks, leads, value
    )
    QUALIFY bool_or(was) OVER copies != bool_or(now) OVER copies
        AND row_number() OVER (copies ORDER BY delivery_kind, delivery_id) = 1
)
SELECT ad_date, campaign_name, adset_name, utm_campaign, delivery_kind, delivery_id,
       count(*) FILTER (now) AS rows_added, count(*) FILTER (was) AS rows_removed,
       sum(if(now, spend, -spend))::BIGINT AS spend_change,
       sum(if(now, value, -value))::BIGINT AS value_change
FROM changed
GROUP BY ALL
