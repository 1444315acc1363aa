WITH accumulated AS (
    SELECT campaign_id, ad_date, min(ad_date) OVER so_far AS first_date,
           sum(total_spend) OVER so_far AS spent
    FROM (${campaign_days})
    WINDOW so_far AS (PARTITION BY campaign_id ORDER BY ad_date)
)
SELECT campaign_id, first_date, min(ad_date) AS crossed_on,
       arg_min(spent, ad_date)::BIGINT AS spend_at_crossing
FROM accumulated
WHERE spent > 500000
GROUP BY campaign_id, first_date
