-- Each county's spells of at least three hot days, with losses during them and in the 28 days before.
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
readings AS (
    SELECT reading_date, county_code, min_temperature, avg_temperature,
           CASE WHEN min_temperature > max_temperature THEN min_temperature ELSE max_temperature END AS max_temperature
    FROM county_temperatures
),
hot AS (
    SELECT *, reading_date - (row_number() OVER (PARTITION BY county_code ORDER BY reading_date))::INT AS run
    FROM readings
    WHERE isfinite(max_temperature) AND max_temperature >= 30
),
spells AS (
    SELECT county_code, min(reading_date) AS first_day, max(reading_date) AS last_day, count(*)::INT AS n_days,
           max(max_temperature) AS peak_temperature
    FROM hot
    GROUP BY county_code, run
    HAVING count(*) >= 3
)
SELECT s.county_code, first_day, last_day, n_days, peak_temperature,
       count(*) FILTER (reading_date >= first_day) AS losses,
       count(*) FILTER (reading_date < first_day) AS losses_before,
       (losses / n_days) / (nullif(losses_before, 0) / 28) AS daily_ratio
FROM spells s LEFT JOIN located l ON l.county_code = s.county_code AND reading_date BETWEEN first_day - 28 AND last_day
GROUP BY 1, 2, 3, 4, 5
