-- The runs of successive editions in which a station keeps its name, category and platform count.
WITH calendar AS (
    SELECT edition_year, row_number() OVER (ORDER BY edition_year) AS place,
           lead(edition_year) OVER (ORDER BY edition_year) AS next_edition
    FROM (SELECT DISTINCT edition_year FROM station_editions)
),
listings AS (
    SELECT edition_year, fields.uic_code AS station_id, fields.alias_libelle_noncontraint AS station_name,
           fields.segmentdrg_libelle AS station_category, fields.gare_nbpltf AS platforms
    FROM station_editions
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition_year, fields.uic_code ORDER BY recordid) = 1
),
runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY station_id, station_name, station_category, platforms ORDER BY place
    ) AS run
    FROM listings JOIN calendar USING (edition_year)
)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY min(edition_year)))::INT AS version,
       min(edition_year) AS valid_from, last(next_edition ORDER BY place) AS valid_to,
       station_name, station_category, platforms
FROM runs
GROUP BY station_id, station_name, station_category, platforms, run
