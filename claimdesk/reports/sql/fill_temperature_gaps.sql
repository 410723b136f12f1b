-- Known daily means, and straight-line estimates across gaps of up to seven days.
WITH known AS (
    SELECT county_code, reading_date, avg_temperature::DOUBLE AS degrees,
           lead(reading_date) OVER by_day - reading_date AS days,
           lead(avg_temperature::DOUBLE) OVER by_day AS next_degrees
    FROM county_temperatures
    WHERE isfinite(avg_temperature)
    WINDOW by_day AS (PARTITION BY county_code ORDER BY reading_date)
)
SELECT county_code, reading_date, degrees AS avg_temperature, false AS estimated FROM known
UNION ALL
SELECT county_code, reading_date + step, degrees + (next_degrees - degrees) * step / days, true
FROM (SELECT *, unnest(range(1, days))::INT AS step FROM known WHERE days <= 8)
