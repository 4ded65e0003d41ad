"""DuckDB equivalents of the queries in ``llm.queries`` that can be expressed in SQL."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_size
    FROM documents
),
lines AS (
    SELECT *, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS parts,
           regexp_replace(array_to_string(parts, ' '), '[1-9]', '0', 'g') AS normal
    FROM (SELECT doc_id, source, host_size, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(parts) > 0
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (is_frequent) AS n_boilerplate_lines,
           sum(len(parts)) FILTER (NOT is_frequent) AS remaining
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS holders,
               holders > 20 OR (holders >= 4 AND holders > host_size / 2) AS is_frequent
        FROM lines
    ) GROUP BY doc_id
),
repeated_triples AS (
    SELECT doc_id, place FROM (
        SELECT doc_id, place, [word, lead(word) OVER w, lead(word, 2) OVER w] AS triple
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ) QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
by_word AS (
    SELECT doc_id, count(DISTINCT covered) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated_triples)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(remaining, 0) >= n_words AS kept,
       coalesce(n_boilerplate_lines, 0) AS n_boilerplate_lines,
       coalesce(remaining, 0)::BIGINT AS words_left
FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN by_word USING (doc_id)"""
