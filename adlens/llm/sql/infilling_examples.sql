WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n,
           [('0x' || substr(sha256(concat('1:', doc_id)), 8 * i + 1, 8))::BIGINT
            FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS prefix_end,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS middle_end,
           coalesce(array_to_string(units[1:prefix_end], ''), '') AS prefix,
           coalesce(array_to_string(units[prefix_end + 1:middle_end], ''), '') AS middle,
           coalesce(array_to_string(units[middle_end + 1:n], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm'
                ELSE 'psm'
           END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE whole
              END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
