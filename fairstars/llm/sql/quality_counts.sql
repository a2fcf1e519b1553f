-- The exact counts of quality_verdicts, and the two fixed rules on them.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, words[place:place + 2] AS three
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS place FROM texts)
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered
          FROM (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, text, words, coalesce(n_repeat_words, 0) AS n_repeat_words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words, len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM counted
