-- The data lines that break their feed's schema, each with the first rule that it breaks.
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
    SELECT *,
           CASE WHEN regexp_full_match(cell,
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)')
                THEN TRY_CAST(cell AS TIMESTAMPTZ) END AS as_time,
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN TRY_CAST(cell AS DATE) END AS as_date,
           CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(cell AS FLOAT) END AS as_number
    FROM cells
),
judged AS (
    SELECT file_id, line_no, feed, line_text,
           CASE WHEN bool_or(n_fields <> n_labels) THEN 'field_count'
                WHEN bool_or(feed <> 'temperatures' AND (place = 1 OR place > n_labels - 3) AND cell IS NULL)
                    THEN 'missing_required'
                WHEN bool_or(column_name LIKE 'Date%' AND cell IS NOT NULL
                             AND if(feed = 'temperatures', as_date IS NULL, as_time IS NULL)) THEN 'bad_time'
                WHEN bool_or(feed = 'temperatures' AND place > 3 AND cell IS NOT NULL AND as_number IS NULL)
                    THEN 'bad_number' END AS reason
    FROM typed
    GROUP BY file_id, line_no, feed, line_text
)
SELECT * FROM judged WHERE reason IS NOT NULL
