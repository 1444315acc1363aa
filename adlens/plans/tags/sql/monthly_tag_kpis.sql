WITH totals AS (
    SELECT ${first_of_month} AS ad_month,
           rpad(strftime(ad_date, '%Y %B'), 14, ' ') AS month_year_str,
           ${decoded_tag} AS decoded_utm_campaign, ${kpi_totals}
    FROM (${distinct_feed})
    GROUP BY ALL
)
SELECT *, ${formatted_kpis} FROM totals
