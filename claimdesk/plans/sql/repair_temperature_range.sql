-- All readings, with a maximum below the minimum raised to it and flagged.
SELECT reading_date, county_code, county_name, min_temperature,
       CASE WHEN min_temperature > max_temperature THEN min_temperature ELSE max_temperature END AS max_temperature,
       avg_temperature, coalesce(min_temperature > max_temperature, false) AS repaired
FROM county_temperatures
