SELECT ${first_of_month} AS ad_month, utm_campaign, ${kpi_totals}
FROM (${distinct_feed})
GROUP BY ALL
