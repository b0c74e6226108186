-- Per load day: stored rows, rows stored more than two days after the event, largest delay in hours.
SELECT CAST(created_at AS DATE) AS load_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE created_at - listened_at > INTERVAL 2 DAY) AS late_rows,
       MAX(epoch_us(created_at) - epoch_us(listened_at)) / 3600000000.0 AS max_delay_hours
FROM listens GROUP BY 1 ORDER BY 1
