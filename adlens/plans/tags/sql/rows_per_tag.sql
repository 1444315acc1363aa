SELECT utm_campaign, count(*) AS n_rows
FROM (${tagged_rows})
WHERE utm_campaign IS NOT NULL
GROUP BY utm_campaign
