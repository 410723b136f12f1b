-- The total variation distance between each month's shares of object types and those a year before.
WITH counts AS (
    SELECT source, date_trunc('month', timezone('Europe/Paris', date_and_time))::DATE AS month_start,
           property_type, count(*) AS n
    FROM (
        SELECT 'loss_reports' AS source, date_and_time, property_type FROM loss_reports
        UNION ALL
        SELECT 'found_objects', date_and_time, property_type FROM found_objects
    )
    WHERE date_and_time IS NOT NULL
    GROUP BY ALL
),
types AS (
    SELECT m.source, m.month_start, property_type,
           sum(if(c.month_start = m.month_start, n, 0))::BIGINT AS present,
           sum(if(c.month_start < m.month_start, n, 0))::BIGINT AS past
    FROM (SELECT DISTINCT source, month_start FROM counts) m
    JOIN counts c ON c.source = m.source AND date_diff('month', c.month_start, m.month_start) IN (0, 12)
    GROUP BY m.source, m.month_start, property_type
),
changes AS (
    SELECT *, present / sum(present) OVER of_month - past / nullif(sum(past) OVER of_month, 0) AS change
    FROM types
    WINDOW of_month AS (PARTITION BY source, month_start)
)
SELECT source, month_start, sum(present)::BIGINT AS n_rows, sum(past)::BIGINT AS n_rows_year_before,
       sum(abs(change)) / 2 AS drift,
       first(property_type ORDER BY abs(change) DESC, property_type) FILTER (change IS NOT NULL) AS top_mover,
       first(change ORDER BY abs(change) DESC, property_type) AS share_change
FROM changes
GROUP BY source, month_start
