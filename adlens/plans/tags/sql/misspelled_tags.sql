WITH spellings AS (
    SELECT trim(regexp_replace(lower(${decoded_tag}), '[ +_-]+', '_', 'g'), '_') AS tag,
           sum(n_rows)::BIGINT AS n_rows
    FROM (${rows_per_tag})
    GROUP BY tag
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_rows DESC, tag) AS place,
           regexp_extract_all(tag, '(?s).') AS letters, list_distinct(letters) AS alphabet
    FROM spellings
    WHERE tag != ''
), pairs AS (
    -- levenshtein counts bytes, so each pair is respelled with one byte for each of its letters.
    SELECT own.tag AS canonical_tag, own.n_rows, other.tag AS suggested_tag,
           other.n_rows AS suggested_rows, other.place,
           levenshtein(
               array_to_string([chr(list_position(own.alphabet, c)) FOR c IN own.letters], ''),
               array_to_string(
                   [chr(ifnull(list_position(own.alphabet, c), 127)) FOR c IN other.letters], ''
               )
           ) AS edit_distance
    FROM ranked own JOIN ranked other
      ON other.place < own.place AND abs(len(own.letters) - len(other.letters)) <= 2
    WHERE levenshtein(own.tag, other.tag) <= 8
)
SELECT canonical_tag, n_rows, suggested_tag, suggested_rows, edit_distance
FROM pairs
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY canonical_tag ORDER BY edit_distance, place) = 1
