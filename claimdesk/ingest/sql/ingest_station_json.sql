-- The typed station columns of every record in a readable register download.
WITH documents AS (
    SELECT download_id, fetched_on,
           CASE WHEN NOT regexp_matches(file_text, '^\s*\[')
                    THEN [line FOR line IN string_split(file_text, chr(10)) IF regexp_matches(line, '\S')]
                WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]')::VARCHAR[] END AS items
    FROM station_files
),
records AS (
    SELECT download_id, fetched_on, TRY_CAST(unnest(items) AS JSON) AS record
    FROM documents
    WHERE list_bool_and([json_valid(item) AND regexp_matches(item, '^\s*\{') FOR item IN items])
),
members AS (
    SELECT download_id, record -> 'fields' AS f FROM records
)
SELECT download_id,
       coalesce(f ->> 'uic_code', 'NOT_A_STATION') AS station_id,
       coalesce(f ->> 'alias_libelle_noncontraint', 'NOT_A_STATION') AS station_name,
       CASE WHEN regexp_full_match(f ->> 'latitude_entreeprincipale_wgs84',
                                   '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(f ->> 'latitude_entreeprincipale_wgs84' AS FLOAT) END AS station_latitude,
       CASE WHEN regexp_full_match(f ->> 'longitude_entreeprincipale_wgs84',
                                   '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(f ->> 'longitude_entreeprincipale_wgs84' AS FLOAT) END AS station_longitude,
       f ->> 'commune_code' AS station_city_code,
       f ->> 'commune_libellemin' AS station_city_name,
       f ->> 'departement_numero' AS station_county_code,
       f ->> 'departement_libellemin' AS station_county_name,
       f ->> 'adresse_cp' AS station_postal_code,
       CASE WHEN regexp_full_match(f ->> 'gare_nbpltf', '\s*[+-]?\d+\s*')
            THEN TRY_CAST(f ->> 'gare_nbpltf' AS INT) END AS station_number_of_platforms,
       f ->> 'segmentdrg_libelle' AS station_category
FROM members
