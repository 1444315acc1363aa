WITH RECURSIVE decoding AS (
    SELECT utm_campaign AS original, utm_campaign, 0::BIGINT AS passes, n_rows
    FROM (${rows_per_tag})
    UNION ALL
    SELECT original, ${decoded_tag}, passes + 1, n_rows
    FROM decoding
    WHERE ${decoded_tag} <> utm_campaign
),
stages AS (
    SELECT original, utm_campaign AS final_tag, passes, ${decoded_tag} IS NULL AS failed, n_rows
    FROM decoding
)
SELECT original AS utm_campaign, final_tag, passes, failed, n_rows
FROM stages
QUALIFY passes = max(passes) OVER (PARTITION BY original)
