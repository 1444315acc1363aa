WITH amounts AS (
    SELECT 'spend' AS kind, campaign_name, ad_date AS day, spend AS amount FROM (${named_feed})
    UNION ALL
    SELECT 'sales', campaign_name, sale_date, sales FROM campaign_sales_daily
), days AS (
    SELECT kind, campaign_name, day, sum(amount)::BIGINT AS amount
    FROM amounts
    WHERE campaign_name IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), clock AS (
    SELECT min(latest) - 28 AS first_open
    FROM (SELECT max(day) AS latest FROM days GROUP BY kind)
    HAVING count(*) = 2
), waiting AS (
    SELECT *, if(kind = 'spend', day + 13, day) AS last_match FROM days WHERE amount > 0
)
SELECT kind, campaign_name, day, amount
FROM waiting ANTI JOIN waiting other
  ON other.campaign_name = waiting.campaign_name AND other.kind != waiting.kind
 AND other.day BETWEEN waiting.last_match - 13 AND waiting.last_match
WHERE last_match + 1 < (SELECT first_open FROM clock)
