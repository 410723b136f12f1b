-- Counties and days that come more than once in readings and revisions, and the facts that they would multiply.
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
repeated AS (
    SELECT reading_date, county_code, count(*) AS n_rows,
           count(DISTINCT row(min_temperature, max_temperature, avg_temperature)) AS n_versions
    FROM (FROM county_temperatures UNION ALL BY NAME FROM temperature_revisions)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT r.reading_date, r.county_code, n_rows, n_versions, count(l.county_code) AS losses,
       count(l.county_code) * (n_rows - 1) AS surplus_fact_rows
FROM repeated r LEFT JOIN located l ON l.county_code = r.county_code AND l.reading_date = r.reading_date
GROUP BY 1, 2, 3, 4
