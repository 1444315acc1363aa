WITH months AS (
    SELECT ad_month, utm_campaign, spend_total,
           1000 * spend_total::DOUBLE / nullif(impressions_total, 0) AS cpm,
           100 * clicks_total::DOUBLE / nullif(impressions_total, 0) AS ctr,
           value_total / nullif(spend_total, 0) - 1 AS romi
    FROM (${tag_month_totals})
    WHERE ad_month IS NOT NULL
)
SELECT this.*, this.cpm - previous.cpm AS cpm_change, this.ctr - previous.ctr AS ctr_change,
       this.romi - previous.romi AS romi_change
FROM months this
LEFT JOIN months previous
    ON this.utm_campaign IS NOT DISTINCT FROM previous.utm_campaign
    AND this.ad_month = previous.ad_month + INTERVAL 1 MONTH
