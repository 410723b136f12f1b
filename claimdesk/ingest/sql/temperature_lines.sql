-- Typed rows of the temperature files that have the right header.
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
)
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') THEN TRY_CAST(f[1] AS DATE) END AS reading_date,
       f[2] AS county_code, f[3] AS county_name,
       CASE WHEN regexp_full_match(f[4], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(f[4] AS FLOAT) END AS min_temperature,
       CASE WHEN regexp_full_match(f[5], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(f[5] AS FLOAT) END AS max_temperature,
       CASE WHEN regexp_full_match(f[6], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(f[6] AS FLOAT) END AS avg_temperature
FROM lines
WHERE feed = 'temperatures'
