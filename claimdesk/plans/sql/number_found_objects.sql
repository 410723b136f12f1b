-- Found objects numbered from 1 in time order.
SELECT row_number() OVER (
           ORDER BY date_and_time NULLS LAST, station_id NULLS LAST, property_nature NULLS LAST,
                    property_type NULLS LAST, recovery_date NULLS LAST, station_name NULLS LAST,
                    recording_type NULLS LAST
       ) AS found_id, *
FROM found_objects
