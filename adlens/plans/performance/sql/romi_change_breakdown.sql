WITH campaigns AS (
    SELECT media_source, campaign, ${first_of_month} AS ad_month,
           sum(spend) AS cost, coalesce(sum(value), 0) / cost - 1 AS romi
    FROM (${both_platforms})
    WHERE ad_date IS NOT NULL
    GROUP BY media_source, campaign, ad_month
    HAVING cost > 0
),
months AS (SELECT media_source, ad_month, wavg(romi, cost) AS romi FROM campaigns GROUP BY ALL),
kept AS (
    SELECT this.media_source, this.ad_month, wavg(old.romi, old.cost) AS earlier,
           wavg(old.romi, this.cost) AS remixed, wavg(this.romi, this.cost) AS later
    FROM campaigns this
    JOIN campaigns old
        ON this.media_source = old.media_source AND this.campaign IS NOT DISTINCT FROM old.campaign
        AND this.ad_month = old.ad_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT this.*, this.romi - old.romi AS romi_change, earlier - old.romi AS from_ended,
       remixed - earlier AS from_mix, later - remixed AS from_performance,
       this.romi - later AS from_started
FROM months this
LEFT JOIN kept USING (media_source, ad_month)
LEFT JOIN months old
    ON this.media_source = old.media_source AND this.ad_month = old.ad_month + INTERVAL 1 MONTH
