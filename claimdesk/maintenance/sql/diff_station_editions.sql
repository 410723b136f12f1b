-- What differs between each edition of the register and the one before it.
WITH listings AS (
    SELECT edition_year, fields.uic_code AS station_id,
           [fields.alias_libelle_noncontraint, fields.segmentdrg_libelle, fields.gare_nbpltf::VARCHAR,
            fields.departement_numero, fields.commune_code, fields.adresse_cp] AS attributes
    FROM station_editions
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition_year, fields.uic_code ORDER BY recordid) = 1
),
steps AS (
    SELECT edition_year, lag(edition_year) OVER (ORDER BY edition_year) AS year_before
    FROM (SELECT DISTINCT edition_year FROM station_editions)
    QUALIFY year_before IS NOT NULL
),
earlier AS (
    SELECT s.edition_year, station_id, attributes AS was FROM listings l JOIN steps s ON l.edition_year = year_before
),
later AS (
    SELECT edition_year, station_id, attributes AS became FROM listings JOIN steps USING (edition_year)
),
pairs AS (
    FROM earlier FULL JOIN later USING (edition_year, station_id)
    JOIN (SELECT station_id, min(edition_year) AS first_year FROM listings GROUP BY station_id) USING (station_id)
)
SELECT station_id, edition_year,
       CASE WHEN became IS NULL THEN 'closed' WHEN edition_year = first_year THEN 'opened' ELSE 'reopened' END
           AS change,
       NULL AS attribute, NULL AS old_value, NULL AS new_value
FROM pairs
WHERE was IS NULL OR became IS NULL
UNION ALL
FROM (
    SELECT station_id, edition_year, 'changed',
           unnest(['station_name', 'station_category', 'platforms',
                   'station_county_code', 'station_city_code', 'station_postal_code']),
           unnest(was) AS old_value, unnest(became) AS new_value
    FROM pairs
    WHERE was IS NOT NULL AND became IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
