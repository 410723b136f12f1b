-- The verdict of the station checks on each yearly edition, and the edition that is live after it.
WITH candidates AS (
    SELECT edition_year, coalesce(fields.uic_code, 'NOT_A_STATION') AS station_id, fields.gare_nbpltf AS platforms
    FROM station_editions
    UNION ALL
    SELECT DISTINCT edition_year, 'NOT_A_STATION', -999 FROM station_editions
),
judged AS (
    SELECT edition_year, count(*) AS n_rows, count(DISTINCT station_id) AS n_keys,
           min(platforms) FILTER (station_id <> 'NOT_A_STATION') AS min_platforms,
           CASE WHEN coalesce(min_platforms, 0) <= 0 THEN 'failed_min'
                WHEN n_rows <> n_keys THEN 'failed_unique_key'
                ELSE 'published' END AS outcome
    FROM candidates
    GROUP BY edition_year
)
SELECT *, max(edition_year) FILTER (outcome = 'published') OVER (ORDER BY edition_year) AS live_edition FROM judged
