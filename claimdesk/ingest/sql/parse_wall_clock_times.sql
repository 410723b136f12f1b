-- Every distinct time text, read as a wall clock and as an instant.
WITH texts AS (
    SELECT split_part(line_text, ';', 1) AS time_text
    FROM export_lines WHERE line_no > 1 AND feed IN ('losses', 'found')
    UNION
    SELECT split_part(line_text, ';', 2) FROM export_lines WHERE line_no > 1 AND feed = 'found'
),
parsed AS (
    SELECT time_text,
           CASE WHEN regexp_full_match(time_text[:19], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN TRY_CAST(time_text[:19] AS TIMESTAMP) END AS wall_clock,
           CASE WHEN wall_clock IS NOT NULL AND regexp_full_match(time_text[20:], '(Z|[+-](0\d|1[0-7]):[0-5]\d)')
                THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS instant
    FROM texts
    WHERE time_text <> ''
)
SELECT time_text, wall_clock, wall_clock::DATE AS wall_date, instant,
       wall_clock = timezone('Europe/Paris', instant) AS agrees
FROM parsed
