WITH totals AS (
    SELECT adset_id, sum(spend)::BIGINT AS total_spend
    FROM facebook_ads_basic_daily
    WHERE adset_id IS NOT NULL
    GROUP BY adset_id
    HAVING total_spend > 0
)
SELECT *, row_number() OVER so_far AS place,
       (sum(total_spend) OVER so_far)::BIGINT AS cumulative_spend,
       cumulative_spend / sum(total_spend) OVER () AS cumulative_share
FROM totals
WINDOW so_far AS (ORDER BY total_spend DESC, adset_id)
