-- The periods in which the snapshot and the publications gave a found object the same recovery time.
WITH published AS (
    SELECT date_and_time, station_id, property_nature, property_type, published_at,
           first(recovery_date ORDER BY update_id DESC) AS recovery_date
    FROM found_updates
    GROUP BY ALL
    UNION ALL
    SELECT date_and_time, station_id, property_nature, property_type, NULL, max(recovery_date)
    FROM found_objects
    GROUP BY 1, 2, 3, 4
),
changes AS (
    FROM published
    WINDOW in_order AS (PARTITION BY date_and_time, station_id, property_nature, property_type
                        ORDER BY published_at NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1 OR recovery_date IS DISTINCT FROM lag(recovery_date) OVER in_order
)
SELECT date_and_time, station_id, property_nature, property_type, (row_number() OVER in_order)::INT AS version,
       published_at AS valid_from, lead(published_at) OVER in_order AS valid_to, recovery_date,
       CASE WHEN published_at IS NULL THEN 'snapshot'
            WHEN recovery_date IS NULL THEN if(row_number() OVER in_order = 1, 'held', 'withdrawn')
            ELSE if(lag(recovery_date) OVER in_order IS NULL, 'entered', 'corrected') END AS change
FROM changes
WINDOW in_order AS (PARTITION BY date_and_time, station_id, property_nature, property_type
                    ORDER BY published_at NULLS FIRST)
