WITH latest AS (${latest_versions})
SELECT fact.*, NULL::BIGINT AS restatement_id
FROM facebook_ads_basic_daily fact ANTI JOIN latest ON ${same_row_key}
UNION ALL BY NAME
SELECT * EXCLUDE (restated_at, withdrawn) FROM latest WHERE NOT withdrawn
