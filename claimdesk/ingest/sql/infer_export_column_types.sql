-- The values of each CSV column counted by kind, and the column's likely type.
WITH headers (feed, header) AS (
    VALUES ('losses', 'Date;Gare;Code UIC;Nature d''objets;Type d''objets;Type d''enregistrement'),
           ('found',
            'Date;Date et heure de restitution;Gare;Code UIC;Nature d''objets;Type d''objets;Type d''enregistrement'),
           ('temperatures', 'Date;Code INSEE département;Département;TMin (°C);TMax (°C);TMoy (°C)')
),
accepted AS (
    SELECT file_id, feed, string_split(header, ';') AS labels
    FROM export_lines JOIN headers USING (feed)
    WHERE line_no = 1 AND regexp_replace(line_text, '^\x{FEFF}', '') = header
),
lines AS (
    SELECT file_id, line_no, feed, line_text, labels,
           [nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS f
    FROM export_lines JOIN accepted USING (file_id, feed)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
),
cells AS (
    SELECT file_id, line_no, feed, line_text, len(f) AS n_fields, len(labels) AS n_labels,
           place, labels[place] AS column_name, f[place] AS cell
    FROM (SELECT *, unnest(generate_series(1, len(labels))) AS place FROM lines)
),
typed AS (
    SELECT feed, column_name, cell,
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN TRY_CAST(cell AS DATE) END AS as_date,
           CASE WHEN regexp_full_match(cell,
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)')
                THEN TRY_CAST(cell AS TIMESTAMPTZ) END AS as_time
    FROM cells
),
counted AS (
    SELECT feed, column_name,
           count(*) - count(cell) AS n_empty,
           count(*) FILTER (regexp_full_match(cell, '-?\d+')) AS n_integer,
           count(*) FILTER (regexp_full_match(cell, '-?\d+\.\d+')) AS n_decimal,
           count(as_date) AS n_date,
           count(as_time) AS n_timestamp,
           count(cell) - n_integer - n_decimal - n_date - n_timestamp AS n_text
    FROM typed
    GROUP BY feed, column_name
)
SELECT *,
       CASE WHEN column_name = 'Code UIC' OR n_text >= greatest(n_decimal, n_integer, n_timestamp, n_date) THEN 'text'
            WHEN n_decimal >= greatest(n_integer, n_timestamp, n_date) THEN 'decimal'
            WHEN n_integer >= greatest(n_timestamp, n_date) THEN 'integer'
            WHEN n_timestamp >= n_date THEN 'timestamp'
            ELSE 'date' END AS likely_type
FROM counted
