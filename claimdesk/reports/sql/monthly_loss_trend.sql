-- Monthly losses per object type, against the year before and over twelve months.
WITH dated AS (
    SELECT property_type, date_trunc('month', timezone('Europe/Paris', date_and_time))::DATE AS month_start
    FROM loss_reports
    WHERE date_and_time IS NOT NULL
),
grid AS (
    SELECT property_type,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated))::DATE
               AS month_start
    FROM (SELECT DISTINCT property_type FROM dated)
),
months AS (
    SELECT g.property_type, g.month_start, count(d.month_start) AS losses
    FROM grid g LEFT JOIN dated d
        ON d.property_type IS NOT DISTINCT FROM g.property_type AND d.month_start = g.month_start
    GROUP BY 1, 2
)
SELECT *, lag(losses, 12) OVER by_month AS losses_year_before,
       100 * (losses - losses_year_before) / nullif(losses_year_before, 0) AS change_percent,
       (sum(losses) OVER (by_month ROWS 11 PRECEDING))::BIGINT AS losses_12_months
FROM months
WINDOW by_month AS (PARTITION BY property_type ORDER BY month_start)
