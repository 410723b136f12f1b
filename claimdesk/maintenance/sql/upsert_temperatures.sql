-- One reading per county and day after all revisions.
WITH latest AS (
    SELECT * FROM temperature_revisions
    QUALIFY row_number() OVER (PARTITION BY reading_date, county_code ORDER BY published_on DESC, revision_id DESC) = 1
),
merged AS (
    SELECT r.* EXCLUDE (published_on), if(t.county_code IS NULL, 'inserted', 'replaced') AS change
    FROM latest r LEFT JOIN county_temperatures t ON t.reading_date = r.reading_date AND t.county_code = r.county_code
    UNION ALL BY NAME
    SELECT *, 'kept' AS change FROM county_temperatures ANTI JOIN latest USING (reading_date, county_code)
)
SELECT reading_date, county_code, county_name, min_temperature,
       CASE WHEN min_temperature > max_temperature THEN min_temperature ELSE max_temperature END AS max_temperature,
       avg_temperature, revision_id, change
FROM merged
