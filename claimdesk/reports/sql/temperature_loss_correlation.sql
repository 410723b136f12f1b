-- Per county, the correlation and slope of daily losses on mean temperature.
WITH stations AS (
    SELECT fields.uic_code AS station_id, fields.departement_numero AS county_code
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
located AS (
    SELECT s.county_code, timezone('Europe/Paris', l.date_and_time)::DATE AS reading_date, l.property_type
    FROM loss_reports l JOIN stations s USING (station_id)
),
days AS (
    SELECT t.county_code, t.reading_date, t.avg_temperature::DOUBLE AS x, count(l.county_code) AS y
    FROM county_temperatures t LEFT JOIN located l ON l.county_code = t.county_code AND l.reading_date = t.reading_date
    WHERE isfinite(t.avg_temperature)
    GROUP BY 1, 2, 3
)
SELECT county_code, count(*) AS n_days, sum(y)::BIGINT AS losses,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS losses_per_degree
FROM days
GROUP BY county_code
