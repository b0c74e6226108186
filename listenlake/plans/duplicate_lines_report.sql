-- Raw lines received more than once, byte for byte.
SELECT MIN(line_id) AS first_line_id, COUNT(*) AS copies, COUNT(DISTINCT landing_file) AS files, value
FROM listen_lines GROUP BY value HAVING COUNT(*) > 1
