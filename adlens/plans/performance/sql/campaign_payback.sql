WITH balances AS (
    SELECT DISTINCT campaign_name, ad_date,
           sum(ifnull(value, 0) - ifnull(spend, 0)) OVER so_far AS balance
    FROM (${named_feed})
    WHERE campaign_name IS NOT NULL AND ad_date IS NOT NULL
    WINDOW so_far AS (PARTITION BY campaign_name ORDER BY ad_date)
),
outlook AS (
    SELECT *, min(balance) OVER (PARTITION BY campaign_name ORDER BY ad_date DESC) AS lowest_ahead
    FROM balances
)
SELECT campaign_name, min(ad_date) AS first_date, min(balance)::BIGINT AS lowest_balance,
       arg_max(balance, ad_date)::BIGINT AS final_balance,
       min(ad_date) FILTER (lowest_ahead >= 0) AS payback_date,
       payback_date - first_date AS payback_days
FROM outlook
GROUP BY campaign_name
