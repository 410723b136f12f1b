-- Each listed desk's recovery rate with its 95 percent Wilson interval, against the rate of all desks.
WITH stations AS (
    SELECT fields.uic_code AS station_id, coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS name
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
desks AS (
    SELECT station_id, name, count(*) AS n, count(recovery_date) AS recovered, recovered / n AS p, 1.96::DOUBLE AS z
    FROM found_objects JOIN stations USING (station_id)
    GROUP BY station_id, name
),
intervals AS (
    SELECT station_id, name AS station_name, n AS found, recovered, 100 * p AS recovery_rate,
           100 * (p + z * z / 2 / n - z * sqrt((p * (1 - p) + z * z / 4 / n) / n)) / (1 + z * z / n) AS rate_low,
           100 * (p + z * z / 2 / n + z * sqrt((p * (1 - p) + z * z / 4 / n) / n)) / (1 + z * z / n) AS rate_high,
           100 * sum(recovered) OVER () / sum(n) OVER () AS network_rate
    FROM desks
)
SELECT *,
       CASE WHEN rate_low > network_rate THEN 'above'
            WHEN rate_high < network_rate THEN 'below'
            ELSE 'unclear' END AS standing
FROM intervals
