WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM documents
), words AS (
    SELECT text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), trigrams AS (
    SELECT *, lag(word) OVER in_text AS one_back, lag(word, 2) OVER in_text AS two_back
    FROM words
    WINDOW in_text AS (PARTITION BY text_no ORDER BY place)
), elsewhere AS (
    SELECT text_no, place, least(place, 3) AS longest,
           count(*) OVER () - n_words AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, text_no) AS singles,
           count(one_back) OVER (PARTITION BY word, one_back)
               - count(one_back) OVER (PARTITION BY word, one_back, text_no) AS pairs,
           count(two_back) OVER (PARTITION BY word, one_back, two_back)
               - count(two_back) OVER (PARTITION BY word, one_back, two_back, text_no) AS triples
    FROM trigrams
), scores AS (
    SELECT text_no,
           CASE WHEN triples > 0 THEN triples / lag(pairs) OVER in_text
                WHEN pairs > 0 THEN pow(0.4, longest - 2) * pairs / lag(singles) OVER in_text
                WHEN singles > 0 THEN pow(0.4, longest - 1) * singles / total
                ELSE pow(0.4, longest) / (total + 1) END AS score,
           singles = 0 AS is_unseen
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY text_no ORDER BY place)
)
SELECT doc_id,
       count(score) AS n_words,
       coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity,
       count(*) FILTER (is_unseen) AS n_unseen
FROM texts LEFT JOIN scores USING (text_no)
GROUP BY text_no, doc_id
