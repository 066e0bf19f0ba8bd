"""DuckDB SQL reference implementation of the quality rules, used by tests to validate the job."""

LINE_FREQUENCY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated) GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
        regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
        FROM texts)
    WHERE len(line_words) > 0
),
marked AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised)
        > greatest(3, 0.01 * count(DISTINCT content) OVER (PARTITION BY source)) AS removed
    FROM lines
),
by_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_again, count(*) FILTER (removed) AS n_gone,
        sum(len(line_words)) FILTER (NOT removed) AS n_left
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_again, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND coalesce(n_left, 0) >= greatest(10, 0.25 * n_words) AS kept,
    coalesce(n_gone, 0) AS n_removed_lines, coalesce(n_left, 0)::BIGINT AS n_kept_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_document USING (doc_id)"""
