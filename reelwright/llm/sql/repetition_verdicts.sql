-- A word lies in a repeat of at least n words exactly if it lies in a window of n words that occurs twice.
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([md5_number(array_to_string(words[i:i + width - 1], ' ')) FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT doc_id, words, unnest([4, 8, 201]) AS width FROM texts)
),
repeated AS (
    SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, width, run) > 1
),
coverage AS (
    SELECT
        doc_id,
        count(DISTINCT place) FILTER (width = 4) AS in_short,
        count(DISTINCT place) FILTER (width = 8) AS in_window,
        count(DISTINCT place) FILTER (width = 201) AS in_long
    FROM (SELECT doc_id, width, unnest(range(start, start + width)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(in_window, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(in_short, 0) <= n_words AND coalesce(in_long, 0) = 0 AS kept,
    coalesce(in_short, 0) AS n_covered_words
FROM texts
LEFT JOIN coverage USING (doc_id)
