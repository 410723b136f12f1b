-- The pairs of station and nature with at least half a percent of the losses that name both.
SELECT station_id, property_nature, count(*) AS estimated_losses, (sum(count(*)) OVER ())::BIGINT AS total_losses
FROM loss_reports
WHERE station_id IS NOT NULL AND property_nature IS NOT NULL
GROUP BY station_id, property_nature
QUALIFY estimated_losses * 200 >= total_losses
