WITH matches AS (
    SELECT ad_date, spend,
           (SELECT count(*) FROM facebook_campaign c WHERE c.campaign_id = fact.campaign_id)
           * (SELECT count(*) FROM facebook_adset a WHERE a.adset_id = fact.adset_id) AS n
    FROM facebook_ads_basic_daily fact
),
steps AS (
    SELECT ad_date, spend AS raw_spend FROM (${both_platforms})
    UNION ALL BY NAME
    SELECT ad_date, spend AS unmatched_spend FROM matches WHERE n = 0
    UNION ALL BY NAME
    SELECT ad_date, spend * (n - 1) AS multiplied_spend FROM matches WHERE n > 1
    UNION ALL BY NAME
    SELECT ad_date, spend AS collapsed_spend FROM (${cleaned_feed})
    UNION ALL BY NAME
    SELECT ad_date, -spend AS collapsed_spend, spend AS reported_spend FROM (${distinct_feed})
)
SELECT ad_date, coalesce(sum(COLUMNS('_spend')), 0)::BIGINT FROM steps GROUP BY ad_date
