"""DuckDB reference queries over `documents`, used by the tests to check results that can be expressed in plain SQL."""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split WHERE text <> ''
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content FROM numbered WHERE content <> ''
), followed AS (
    SELECT doc_id, number, list(content) OVER next_three AS contents, list(number) OVER next_three AS numbers
    FROM filled
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, numbers[size] AS last_number, contents[:size] AS run
    FROM followed, unnest(generate_series(1, len(contents))) AS sizes(size)
    WHERE size = 3 OR length(array_to_string(contents[:size], '')) >= 200
), later AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number FROM later
), judged AS (
    SELECT doc_id, number, line, deleted.number IS NOT NULL AS goes,
           lag(deleted.number) OVER (PARTITION BY doc_id ORDER BY number) IS NULL AS follows_kept
    FROM numbered LEFT JOIN deleted USING (doc_id, number)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), left(any_value(text), 0)) AS text,
       count(number) AS n_lines,
       count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (goes AND follows_kept) AS n_runs
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split
), windows AS (
    SELECT doc_id, number, word || ' ' || lead(word) OVER by_place || ' ' || lead(word, 2) OVER by_place AS phrase
    FROM numbered
    WINDOW by_place AS (PARTITION BY doc_id ORDER BY number)
), repeated AS (
    SELECT doc_id, number FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT number + step) AS repeats FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
