WITH adsets AS (
    SELECT campaign_id, adset_id, sum(impressions) AS n, sum(clicks) AS c
    FROM facebook_ads_basic_daily
    WHERE campaign_id IS NOT NULL AND adset_id IS NOT NULL
        AND impressions > 0 AND clicks BETWEEN 0 AND impressions
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(n) OVER campaign - n AS m, sum(c) OVER campaign - c AS d, (c + d) / (n + m) AS p
    FROM adsets
    WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT campaign_id, adset_id, n::BIGINT AS total_impressions, c::BIGINT AS total_clicks,
       m::BIGINT AS rest_impressions, d::BIGINT AS rest_clicks,
       (c / n - d / m) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / m)), 0) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'better' WHEN z_score < -1.96 THEN 'worse'
            ELSE 'unclear' END AS verdict
FROM compared
WHERE m > 0
