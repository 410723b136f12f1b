-- Each export's new declarations, their further copies, and the rows that an earlier export had brought.
WITH numbered AS (
    SELECT export_date, row_number() OVER sendings AS copy, export_date - first(export_date) OVER sendings AS days
    FROM loss_reports
    WINDOW sendings AS (
        PARTITION BY date_and_time, station_name, station_id, property_nature, property_type, recording_type
        ORDER BY export_date
    )
)
SELECT export_date, count(*) AS n_rows, count(*) FILTER (copy = 1) AS n_new,
       count(*) FILTER (copy > 1 AND days = 0) AS n_doubled, count(*) FILTER (days > 0) AS n_resent,
       max(days)::INT AS oldest_resent_days
FROM numbered
GROUP BY export_date
