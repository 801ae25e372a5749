-- Each text's measures, and whether it passes all quality rules.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, [word, lead(word) OVER reading, lead(word, 2) OVER reading] AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE phrase[3] IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 2 * n_dup_lines <= len(lines)
           AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * len(regexp_extract_all(body, '[A-Z]')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars AS kept
FROM split LEFT JOIN repeats USING (doc_id)
