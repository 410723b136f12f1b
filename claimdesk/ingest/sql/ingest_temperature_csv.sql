-- The typed temperature lines without their line numbers.
SELECT * EXCLUDE (line_no) FROM temperature_lines
