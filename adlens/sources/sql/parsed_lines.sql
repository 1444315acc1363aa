WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){10}') AS well_formed,
           [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS fields
    FROM google_ads_export_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND fields[1] >= '0001' THEN try_cast(fields[1] AS DATE) END AS ad_date,
           [
               CASE WHEN regexp_full_match(field, '-?[0-9]+') THEN try_cast(field AS BIGINT) END
               FOR field IN fields[4:9]
           ] AS measures
    FROM split
)
SELECT line_id, ad_date, fields[2] AS campaign_name, fields[3] AS adset_name,
       measures[1] AS spend, measures[2] AS impressions, measures[3] AS reach,
       measures[4] AS clicks, measures[5] AS leads, measures[6] AS value,
       fields[10] AS url_parameters, file_name,
       CASE WHEN coalesce(line_text, '') = '' OR line_text = 'ad_date,campaign_name,adset_name,'
                || 'spend,impressions,reach,clicks,leads,value,url_parameters' THEN 'skipped'
            WHEN well_formed AND (ad_date IS NULL) = (fields[1] IS NULL)
                AND list_count(measures) = list_count(fields[4:9]) THEN 'loaded'
            ELSE 'rejected' END AS outcome
FROM typed
