WITH report AS (
    SELECT ad_date, campaign_id, ${sums}, ${kpis}
    FROM (${upsert_restated_rows})
    GROUP BY ad_date, campaign_id
    HAVING sum(spend) > 0 AND sum(impressions) > 0 AND sum(clicks) > 0 AND sum(value) > 0
)
SELECT *, EXISTS (
    FROM facebook_ads_restated restatement
    WHERE restatement.ad_date IS NOT DISTINCT FROM report.ad_date
        AND restatement.campaign_id IS NOT DISTINCT FROM report.campaign_id
) AS restated
FROM report
