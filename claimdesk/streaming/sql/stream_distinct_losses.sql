-- Each loss declaration once.
SELECT DISTINCT date_and_time, station_name, station_id, property_nature, property_type, recording_type
FROM loss_reports
