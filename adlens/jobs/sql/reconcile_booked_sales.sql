WITH feeds AS (
    SELECT campaign_name, date_trunc('month', ad_date)::DATE AS month, true AS in_feeds,
           sum(spend) AS spend, sum(value) AS value
    FROM (${named_feed})
    GROUP BY ALL
), books AS (
    SELECT campaign_name, date_trunc('month', sale_date)::DATE AS month, sum(sales) AS sales
    FROM campaign_sales_daily
    WHERE sale_date IS NOT NULL AND campaign_name IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT coalesce(feeds.campaign_name, books.campaign_name) AS campaign_name,
           coalesce(feeds.month, books.month) AS month,
           CASE WHEN sales IS NULL THEN 'feeds' WHEN in_feeds THEN 'both' ELSE 'books'
           END AS found_in,
           ifnull(spend, 0)::BIGINT AS total_spend,
           ifnull(value, 0)::BIGINT AS total_value,
           ifnull(sales, 0)::BIGINT AS booked_sales
    FROM feeds FULL JOIN books
      ON feeds.campaign_name = books.campaign_name AND feeds.month = books.month
)
SELECT *,
       sum(total_value - booked_sales) OVER (
           PARTITION BY campaign_name ORDER BY month NULLS LAST
       )::BIGINT AS open_value,
       total_value / nullif(total_spend, 0) - 1 AS romi,
       booked_sales / nullif(total_spend, 0) - 1 AS booked_romi
FROM months
