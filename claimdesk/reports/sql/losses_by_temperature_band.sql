-- Losses per five-degree band and object type, also per county-day.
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
banded AS (
    SELECT reading_date, county_code, (floor(avg_temperature::DOUBLE / 5) * 5)::INT AS band_start,
           count(*) OVER (PARTITION BY band_start) AS county_days
    FROM county_temperatures
    WHERE isfinite(avg_temperature) AND avg_temperature BETWEEN -100 AND 100
)
SELECT band_start, property_type, count(*) AS losses, county_days, count(*) / county_days AS losses_per_county_day,
       count(*) / sum(count(*)) OVER (PARTITION BY band_start) AS share_of_band
FROM located JOIN banded USING (reading_date, county_code)
GROUP BY band_start, property_type, county_days
