-- Each station's five commonest natures, with share and lift.
WITH pairs AS (
    SELECT coalesce(station_id, 'NOT_A_STATION') AS station_id, property_nature, count(*) AS losses
    FROM loss_reports
    WHERE property_nature IS NOT NULL
    GROUP BY 1, 2
)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY losses DESC, property_nature))::INT AS rank,
       property_nature, losses, losses / sum(losses) OVER (PARTITION BY station_id) AS share,
       share / (sum(losses) OVER (PARTITION BY property_nature) / sum(losses) OVER ()) AS lift
FROM pairs
QUALIFY rank <= 5
