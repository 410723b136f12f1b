WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS FIRST) AS text_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(lower(whole), '[\pL\pM\pN]+') AS words
    FROM documents
), words AS (
    SELECT text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ngrams AS (
    SELECT text_no, string_agg(word, ' ') OVER (PARTITION BY text_no ORDER BY place ROWS 4 PRECEDING) AS ngram
    FROM words
    QUALIFY place >= least(n_words, 5)
    UNION
    SELECT text_no, whole FROM texts WHERE len(words) = 0
), sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS size FROM ngrams
), links AS MATERIALIZED (
    SELECT own.text_no, other.text_no AS other_no
    FROM sets AS own JOIN sets AS other USING (ngram)
    GROUP BY own.text_no, other.text_no, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
), reached AS (
    SELECT text_no, other_no FROM links
    UNION
    SELECT reached.text_no, links.other_no FROM reached JOIN links ON links.text_no = reached.other_no
), classes AS (
    SELECT text_no, min(other_no) AS leader_no, count(*) AS class_size FROM reached GROUP BY text_no
), degrees AS (
    SELECT text_no, count(*) - 1 AS n_links FROM links GROUP BY text_no
)
SELECT own.doc_id, leader.doc_id AS class_id, class_size, n_links
FROM texts AS own
JOIN classes USING (text_no)
JOIN degrees USING (text_no)
JOIN texts AS leader ON leader.text_no = leader_no
