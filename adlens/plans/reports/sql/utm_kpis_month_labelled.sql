WITH totals AS (
    SELECT ad_date, campaign_name, adset_name, ${decoded_tag} AS decoded_utm_campaign,
           ${kpi_totals}
    FROM (${distinct_feed})
    GROUP BY ALL
)
SELECT ${first_of_month} AS ad_month, rpad(strftime(ad_date, '%Y %B'), 14, ' ') AS month_year_str,
       decoded_utm_campaign, COLUMNS('_total'), ctr_percent, cpc_cents, cpm_cents, romi_percent
FROM (SELECT *, ${formatted_kpis} FROM totals)
ORDER BY ad_date, campaign_name, adset_name, decoded_utm_campaign
LIMIT 100
