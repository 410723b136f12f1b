-- Typed rows of the found-object files that have the right header.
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
SELECT file_id,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)')
            THEN TRY_CAST(f[1] AS TIMESTAMPTZ) END AS date_and_time,
       CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)')
            THEN TRY_CAST(f[2] AS TIMESTAMPTZ) END AS recovery_date,
       coalesce(f[3], 'NOT_A_STATION') AS station_name, coalesce(f[4], 'NOT_A_STATION') AS station_id,
       f[5] AS property_nature, f[6] AS property_type, f[7] AS recording_type
FROM lines
WHERE feed = 'found'
