WITH known AS (
    SELECT adset_id, ad_date, spend, ${tag} AS tag
    FROM facebook_ads_basic_daily
    WHERE adset_id IS NOT NULL AND ad_date IS NOT NULL
),
untagged AS (
    SELECT adset_id, ad_date, count(*) AS untagged_rows,
           coalesce(sum(spend), 0)::BIGINT AS untagged_spend
    FROM known WHERE tag IS NULL GROUP BY ALL
),
tagged AS (
    SELECT adset_id, ad_date AS tag_date, min(tag) AS filled_tag
    FROM known WHERE tag IS NOT NULL GROUP BY ALL
)
SELECT untagged.*, tag_date, filled_tag
FROM untagged ASOF LEFT JOIN tagged ON untagged.adset_id = tagged.adset_id AND ad_date >= tag_date
