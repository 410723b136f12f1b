-- Losses per station, city, county and network, each with its share of the level above.
WITH stations AS (
    SELECT fields.uic_code AS station_id, fields.departement_numero AS county_code, fields.commune_code AS city_code
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
placed AS (
    SELECT county_code, city_code, station_id FROM loss_reports JOIN stations USING (station_id)
)
SELECT 'station' AS level, county_code, city_code, station_id, count(*) AS losses, 1::BIGINT AS stations,
       count(*) / sum(count(*)) OVER (PARTITION BY county_code, city_code) AS share_of_parent
FROM placed GROUP BY county_code, city_code, station_id
UNION ALL
SELECT 'city', county_code, city_code, NULL, count(*), count(DISTINCT station_id),
       count(*) / sum(count(*)) OVER (PARTITION BY county_code)
FROM placed GROUP BY county_code, city_code
UNION ALL
SELECT 'county', county_code, NULL, NULL, count(*), count(DISTINCT station_id), count(*) / sum(count(*)) OVER ()
FROM placed GROUP BY county_code
UNION ALL
SELECT 'network', NULL, NULL, NULL, count(*), count(DISTINCT station_id), NULL FROM placed HAVING count(*) > 0
