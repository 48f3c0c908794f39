-- Per document, the counts behind the quality rules and the verdict of the two fixed rules.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM split
), shingled AS (
    SELECT row_no, start, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later
                               || ' ' || lead(word, 3) OVER later || ' ' || lead(word, 4) OVER later AS shingle
    FROM placed
    WINDOW later AS (PARTITION BY row_no ORDER BY start)
), windows AS (
    SELECT row_no, start FROM shingled WHERE shingle IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, shingle) > 1
), repeated AS (
    SELECT row_no, count(DISTINCT start + step) AS n FROM windows, range(5) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row_no)
