WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT DISTINCT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM worded
), windows AS (
    SELECT doc_id, n, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM positions WINDOW w AS (PARTITION BY doc_id ORDER BY n)
), repeated AS (
    SELECT doc_id, count(DISTINCT n + step) AS n_repeat_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, lower(regexp_replace(line, '[^\p{L}\p{M}]+', '', 'g')) AS letters
    FROM (SELECT * EXCLUDE (text), md5(text) AS copy_of, unnest(string_split(text, chr(10))) AS line
          FROM (SELECT DISTINCT doc_id, source, text,
                       count(DISTINCT ifnull(md5(text), '')) OVER (PARTITION BY source) AS host_docs
                FROM documents))
    WHERE letters != ''
), boilerplate AS (
    SELECT doc_id, count(*) AS n_lines, sum(length(line))::BIGINT AS chars
    FROM (FROM lines QUALIFY count(DISTINCT copy_of) OVER (PARTITION BY source, letters)
                             > greatest(10, 0.01 * host_docs))
    GROUP BY doc_id
), measured AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded_lines
    FROM worded LEFT JOIN repeated USING (doc_id) LEFT JOIN boilerplate USING (doc_id)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
       coalesce(measured.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(measured.n_repeat_words, 0) > 50 * len(words) AS base_failed,
       NOT base_failed AND 2 * coalesce(chars, 0) <= length(text) AS kept,
       coalesce(n_lines, 0) AS n_removed_lines, coalesce(chars, 0) AS removed_chars
FROM measured
