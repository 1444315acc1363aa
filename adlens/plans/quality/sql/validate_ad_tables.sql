WITH cells AS (
    SELECT 'facebook_ads_basic_daily' AS table_name, *
    FROM (SELECT ${column_counts} FROM facebook_ads_basic_daily)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'google_ads_basic_daily', *
    FROM (SELECT ${column_counts} FROM google_ads_basic_daily)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'facebook_campaign', *
    FROM (SELECT ${column_counts} FROM facebook_campaign)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'facebook_adset', *
    FROM (SELECT ${column_counts} FROM facebook_adset)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT *,
           column_name IN ('spend', 'impressions', 'reach', 'clicks', 'leads', 'value')
               AS is_measure
    FROM cells
)
SELECT table_name, column_name, counts[1] AS n_rows, counts[1] - counts[2] AS n_null,
       CASE WHEN is_measure THEN counts[3] END AS n_zero,
       CASE WHEN is_measure THEN counts[4] END AS n_negative,
       CASE WHEN NOT is_measure AND column_name <> 'ad_date' THEN counts[5] END AS n_empty
FROM typed
