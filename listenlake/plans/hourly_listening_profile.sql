-- Listens and distinct listeners by hour of day, all 24 hours.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens),
h AS (SELECT CAST(unnest(generate_series(0, 23)) AS INTEGER) AS hour),
c AS (SELECT CAST(hour(listened_at) AS INTEGER) AS hour, COUNT(*) AS n, COUNT(DISTINCT user_name) AS u FROM l GROUP BY 1)
SELECT h.hour, COALESCE(n, 0) AS listens, COALESCE(u, 0) AS listeners FROM h LEFT JOIN c USING (hour) ORDER BY h.hour
