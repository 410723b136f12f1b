-- Natures per type, with spelling variants gathered under the commonest.
WITH records AS (
    SELECT 'loss_reports' AS source, date_and_time, station_id, property_nature, property_type, NULL AS recovery_date
    FROM loss_reports
    UNION ALL
    SELECT 'found_objects', date_and_time, station_id, property_nature, property_type, recovery_date FROM found_objects
),
spellings AS (
    SELECT property_type, property_nature,
           count(*) FILTER (source = 'loss_reports') AS losses, count(*) FILTER (source = 'found_objects') AS found
    FROM records
    WHERE property_nature IS NOT NULL
    GROUP BY ALL
)
SELECT property_type, lower(trim(nfc_normalize(property_nature), ' ')) AS nature_key,
       first(property_nature ORDER BY losses + found DESC, property_nature) AS label,
       count(*) AS n_spellings, sum(losses)::BIGINT AS losses, sum(found)::BIGINT AS found
FROM spellings
GROUP BY 1, 2
