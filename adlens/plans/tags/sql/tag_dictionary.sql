SELECT utm_campaign, ${decoded_tag} AS decoded_utm_campaign,
       count(*) FILTER (media_source = 'fb') AS fb_rows,
       count(*) FILTER (media_source = 'google') AS google_rows,
       min(ad_date) AS first_date, max(ad_date) AS last_date,
       coalesce(sum(spend), 0)::BIGINT AS total_spend
FROM (${tagged_rows})
WHERE utm_campaign IS NOT NULL
GROUP BY utm_campaign
