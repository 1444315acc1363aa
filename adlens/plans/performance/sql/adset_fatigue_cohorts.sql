WITH shown AS (
    SELECT *, min(ad_date) OVER (PARTITION BY adset_id) AS launch
    FROM facebook_ads_basic_daily
    WHERE adset_id IS NOT NULL AND ad_date IS NOT NULL AND impressions > 0
)
SELECT date_trunc('month', launch)::DATE AS launch_month, (ad_date - launch) // 7 AS age_weeks,
       count(DISTINCT adset_id) AS n_adsets, sum(impressions)::BIGINT AS total_impressions,
       coalesce(sum(reach), 0)::BIGINT AS total_reach,
       coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
       100 * total_clicks / total_impressions AS ctr,
       total_impressions / nullif(total_reach, 0) AS frequency
FROM shown
GROUP BY launch_month, age_weeks
