-- Every station ever listed, with its values from the latest edition that lists it.
SELECT coalesce(fields.uic_code, 'NOT_A_STATION') AS station_id,
       coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name,
       CASE WHEN regexp_full_match(fields.latitude_entreeprincipale_wgs84,
                                   '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(fields.latitude_entreeprincipale_wgs84 AS FLOAT) END AS station_latitude,
       CASE WHEN regexp_full_match(fields.longitude_entreeprincipale_wgs84,
                                   '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(fields.longitude_entreeprincipale_wgs84 AS FLOAT) END AS station_longitude,
       fields.commune_code AS station_city_code,
       fields.commune_libellemin AS station_city_name,
       fields.departement_numero AS station_county_code,
       fields.departement_libellemin AS station_county_name,
       fields.adresse_cp AS station_postal_code,
       TRY_CAST(fields.gare_nbpltf AS INT) AS station_number_of_platforms,
       fields.segmentdrg_libelle AS station_category,
       min(edition_year) OVER (PARTITION BY fields.uic_code) AS first_edition,
       edition_year AS last_edition,
       edition_year = (SELECT max(edition_year) FROM station_editions) AS active
FROM station_editions
WHERE fields.uic_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY edition_year DESC, recordid) = 1
