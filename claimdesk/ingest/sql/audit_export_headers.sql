-- A verdict on the header of every downloaded CSV file.
WITH headers (feed, header) AS (
    VALUES ('losses', 'Date;Gare;Code UIC;Nature d''objets;Type d''objets;Type d''enregistrement'),
           ('found',
            'Date;Date et heure de restitution;Gare;Code UIC;Nature d''objets;Type d''objets;Type d''enregistrement'),
           ('temperatures', 'Date;Code INSEE département;Département;TMin (°C);TMax (°C);TMoy (°C)')
),
files AS (
    SELECT file_id, feed,
           coalesce(string_split(max(regexp_replace(line_text, '^\x{FEFF}', '')) FILTER (line_no = 1), ';'), [])
               AS given,
           coalesce(string_split(any_value(header), ';'), []) AS expected,
           count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM export_lines LEFT JOIN headers USING (feed)
    GROUP BY file_id, feed
),
compared AS (
    SELECT *, [label FOR label IN expected IF NOT list_contains(given, label)] AS absent FROM files
)
SELECT file_id, feed,
       CASE WHEN len(absent) = len(expected) THEN 'missing'
            WHEN given = expected THEN 'ok'
            WHEN len(absent) = 0 AND len(given) = len(expected) THEN 'reordered'
            ELSE 'changed' END AS verdict,
       coalesce(array_to_string(absent, ';'), '') AS missing_names, data_lines
FROM compared
