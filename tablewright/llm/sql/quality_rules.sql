WITH split AS (
    SELECT doc_id, source, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word_list,
        string_split(coalesce(text, ''), chr(10)) AS line_list,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
words AS (SELECT doc_id, unnest(word_list) AS word, generate_subscripts(word_list, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT * FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(
        regexp_replace(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9]+', '0', 'g'),
        '[^\x20\x09-\x0D]+'
    ) AS line_key
    FROM (SELECT doc_id, source, unnest(line_list) AS line FROM split)
),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line_key) AS n FROM lines WHERE len(line_key) > 0
),
judged AS (SELECT *, source IS NOT NULL AND n > 10 AS removed FROM counted),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_duplicates, count(*) FILTER (removed) AS n_lines,
        sum(len(line_key)) FILTER (removed) AS n_lost
    FROM judged
    GROUP BY doc_id
),
figures AS (
    SELECT doc_id, len(word_list) AS n_words, coalesce(length(array_to_string(word_list, '')), 0) AS word_chars,
        n_symbols, coalesce(n_duplicates, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        coalesce(n_lines, 0) AS n_removed_lines, coalesce(n_lost, 0)::BIGINT AS n_removed_words,
        100 * n_removed_words > 70 * n_words AS depleted
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, depleted, n_removed_lines, n_removed_words
FROM figures
