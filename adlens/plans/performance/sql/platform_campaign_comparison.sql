WITH totals AS (
    SELECT campaign_name, media_source, ${sums_or_zero}, ${kpis}
    FROM (${named_feed})
    WHERE campaign_name IS NOT NULL
    GROUP BY campaign_name, media_source
)
SELECT campaign_name,
       CASE WHEN g.media_source IS NULL THEN 'fb' WHEN f.media_source IS NULL THEN 'google'
            ELSE 'both' END AS platforms,
       f.total_spend AS fb_spend, f.total_value AS fb_value, f.cpc AS fb_cpc, f.romi AS fb_romi,
       g.total_spend AS google_spend, g.total_value AS google_value,
       g.cpc AS google_cpc, g.romi AS google_romi
FROM (FROM totals WHERE media_source = 'fb') f
FULL JOIN (FROM totals WHERE media_source = 'google') g USING (campaign_name)
