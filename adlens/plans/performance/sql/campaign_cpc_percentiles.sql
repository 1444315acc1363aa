WITH priced AS (
    SELECT campaign_id, clicks, spend / clicks AS price,
           sum(clicks) OVER (PARTITION BY campaign_id ORDER BY spend / clicks) AS so_far,
           sum(clicks) OVER (PARTITION BY campaign_id) AS overall
    FROM facebook_ads_basic_daily
    WHERE clicks > 0 AND spend IS NOT NULL
)
SELECT campaign_id, count(*) AS n_rows, sum(clicks)::BIGINT AS total_clicks,
       min(price) FILTER (100 * so_far >= 50 * overall) AS cpc_p50,
       min(price) FILTER (100 * so_far >= 90 * overall) AS cpc_p90
FROM priced
GROUP BY campaign_id
