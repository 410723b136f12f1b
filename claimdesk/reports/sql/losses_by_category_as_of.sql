-- Losses per year, the station's category at the time, and its category now.
WITH stations AS (
    SELECT fields.uic_code AS station_id, fields.segmentdrg_libelle AS station_category
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
counts AS (
    SELECT station_id, year(timezone('Europe/Paris', date_and_time))::INT AS year, count(*) AS losses
    FROM loss_reports
    WHERE date_and_time IS NOT NULL AND station_id IS NOT NULL
    GROUP BY 1, 2
),
categorised AS (
    SELECT c.year, c.losses, s.station_category AS category_now,
           (SELECT e.fields.segmentdrg_libelle FROM station_editions e
            WHERE e.fields.uic_code = c.station_id AND e.edition_year <= c.year
            ORDER BY e.edition_year DESC, e.recordid LIMIT 1) AS category_then
    FROM counts c LEFT JOIN stations s USING (station_id)
)
SELECT year, category_then, category_now, sum(losses)::BIGINT AS losses FROM categorised GROUP BY ALL
