-- Areas of stations that chains of hops of at most 5 km connect, from the transitive closure.
WITH RECURSIVE stations AS (
    SELECT fields.uic_code AS station_id, fields.wgs_84 AS place
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
points AS (
    SELECT station_id, radians(place[1]) AS lat, radians(place[2]) AS lon
    FROM stations
    WHERE len(place) = 2 AND isfinite(place[1]) AND isfinite(place[2])
),
hops AS (
    SELECT a.station_id AS origin, b.station_id AS neighbour
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371 * asin(sqrt(least(
              pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2), 1
          ))) <= 5
),
reach AS (
    SELECT station_id, station_id AS member FROM stations
    UNION
    SELECT station_id, neighbour FROM reach JOIN hops ON origin = member
),
counts AS (
    SELECT station_id AS member, count(*) AS losses FROM loss_reports GROUP BY 1
)
SELECT station_id, min(member) AS area_id, count(*) AS area_stations, coalesce(sum(losses), 0)::BIGINT AS area_losses
FROM reach LEFT JOIN counts USING (member)
GROUP BY station_id
