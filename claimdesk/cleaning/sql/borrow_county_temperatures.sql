-- The daily means that a county lacks, weighted from its three nearest measured counties.
WITH stations AS (
    SELECT fields.departement_numero AS county_code, fields.wgs_84 AS place
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
centres AS (
    SELECT county_code, radians(avg(place[1])) AS lat, radians(avg(place[2])) AS lon
    FROM stations
    WHERE county_code IS NOT NULL AND len(place) = 2 AND isfinite(place[1]) AND isfinite(place[2])
    GROUP BY county_code
),
known AS (
    FROM county_temperatures WHERE isfinite(avg_temperature)
),
neighbours AS (
    SELECT a.county_code, b.county_code AS lender,
           2 * 6371 * asin(sqrt(
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)
           )) AS km
    FROM centres a JOIN centres b ON a.county_code <> b.county_code
    WHERE b.county_code IN (SELECT county_code FROM known)
    QUALIFY row_number() OVER (PARTITION BY a.county_code ORDER BY km, lender) <= 3
)
SELECT n.county_code, reading_date, weighted_avg(avg_temperature::DOUBLE, 1 / (1 + km)) AS avg_temperature,
       count(*) AS lenders
FROM neighbours n JOIN known k ON k.county_code = lender
WHERE NOT EXISTS (FROM known own WHERE own.county_code = n.county_code AND own.reading_date = k.reading_date)
GROUP BY n.county_code, reading_date
