WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    (
        SELECT count(*) - count(DISTINCT line) FROM lines
        WHERE lines.doc_id = texts.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS n_dup_lines,
    (SELECT count(DISTINCT place) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
FROM texts
