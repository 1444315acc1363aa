SELECT *, concat_ws(
    ',',
    CASE WHEN ad_date IS NULL THEN 'no_date' END,
    CASE WHEN campaign IS NULL THEN 'no_campaign' END,
    CASE WHEN adset IS NULL THEN 'no_adset' END,
    CASE WHEN spend < 0 OR impressions < 0 OR reach < 0 OR clicks < 0 OR leads < 0 OR value < 0
         THEN 'negative_measure' END,
    CASE WHEN clicks > impressions THEN 'clicks_over_impressions' END,
    CASE WHEN reach > impressions THEN 'reach_over_impressions' END
) AS reasons
FROM (${both_platforms})
WHERE reasons <> ''
