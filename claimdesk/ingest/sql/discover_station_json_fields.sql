-- Every member path and JSON kind in the readable register downloads.
WITH RECURSIVE documents AS (
    SELECT download_id, fetched_on,
           CASE WHEN NOT regexp_matches(file_text, '^\s*\[')
                    THEN [line FOR line IN string_split(file_text, chr(10)) IF regexp_matches(line, '\S')]
                WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]')::VARCHAR[] END AS items
    FROM station_files
),
records AS (
    SELECT download_id, fetched_on, TRY_CAST(unnest(items) AS JSON) AS record
    FROM documents
    WHERE list_bool_and([json_valid(item) AND regexp_matches(item, '^\s*\{') FOR item IN items])
),
members AS (
    SELECT download_id, fetched_on, NULL::VARCHAR AS path, record AS member FROM records
    UNION ALL
    SELECT m.download_id, m.fetched_on, concat_ws('.', m.path, child.key), child.value
    FROM members m, json_each(m.member) AS child
    WHERE json_type(m.member) = 'OBJECT'
)
SELECT path,
       CASE WHEN json_type(member) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(member))
            WHEN json_type(member) = 'VARCHAR' THEN 'string'
            ELSE 'number' END AS json_kind,
       count(*) AS n_records, count(DISTINCT download_id) AS n_files,
       min(fetched_on) AS first_seen, max(fetched_on) AS last_seen
FROM members
WHERE path IS NOT NULL
GROUP BY ALL
