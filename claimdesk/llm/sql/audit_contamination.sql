WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), words AS (
    SELECT text_no, is_item, item_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), sizes AS (
    SELECT DISTINCT least(n_words, 10) AS size FROM words WHERE is_item
), runs AS MATERIALIZED (
    SELECT text_no, is_item, item_id, n_words, size, place, string_agg(word, ' ') OVER onward AS run
    FROM words JOIN sizes ON size <= n_words
    WINDOW onward AS (PARTITION BY text_no, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY place + size - 1 <= n_words
), hits AS (
    SELECT own.text_no, item.item_id, unnest(range(own.place, own.place + own.size)) AS place
    FROM runs AS own JOIN runs AS item USING (run)
    WHERE NOT own.is_item AND item.is_item AND item.size = least(item.n_words, 10)
)
SELECT doc_id,
       len(words) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
GROUP BY text_no, doc_id, n_words
