WITH days AS (
    SELECT campaign_name, ad_date, ifnull(sum(spend), 0)::BIGINT AS total_spend
    FROM (${named_feed})
    WHERE campaign_name IS NOT NULL AND ad_date IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, count(entry_id) AS n_entries, ifnull(sum(sales), 0)::BIGINT AS week_sales,
       total_spend > 0 AND week_sales <= 0 AS no_sales
FROM days LEFT JOIN campaign_sales_daily books
  ON books.campaign_name = days.campaign_name AND sale_date BETWEEN ad_date AND ad_date + 6
GROUP BY days.campaign_name, ad_date, total_spend
