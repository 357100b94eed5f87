WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (FROM documents ORDER BY doc_id, text)
),
windows AS (
    SELECT row_id, unnest(range(1, len(words) - 1)) AS first_word,
        unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS three_words
    FROM split
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, three_words) > 1),
covered AS (
    SELECT row_id, count(DISTINCT word) AS n_covered
    FROM (SELECT row_id, unnest(range(first_word, first_word + 3)) AS word FROM repeated)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
