WITH latest AS (
    SELECT ad_date, campaign_id, adset_id, url_parameters, min(restated_at) AS first_restated_at
    FROM facebook_ads_restated
    GROUP BY ALL
)
SELECT fact.*, NULL::BIGINT AS restatement_id, false AS withdrawn,
       NULL AS valid_from, first_restated_at AS valid_to
FROM facebook_ads_basic_daily fact LEFT JOIN latest ON ${same_row_key}
UNION ALL BY NAME
SELECT * EXCLUDE (restated_at), restated_at AS valid_from,
       lead(restated_at) OVER (
           PARTITION BY ad_date, campaign_id, adset_id, url_parameters
           ORDER BY restated_at, restatement_id
       ) AS valid_to
FROM (SELECT DISTINCT * FROM facebook_ads_restated)
