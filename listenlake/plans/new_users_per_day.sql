-- Users whose first listen falls on each day, and the running total.
WITH b AS (SELECT MIN(CAST(listened_at AS DATE)) lo, MAX(CAST(listened_at AS DATE)) hi FROM listens),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL),
f AS (SELECT user_name, CAST(MIN(listened_at) AS DATE) AS date FROM listens GROUP BY 1),
c AS (SELECT date, COUNT(*) AS n FROM f GROUP BY 1)
SELECT d.date, COALESCE(c.n, 0) AS new_users,
       CAST(SUM(COALESCE(c.n, 0)) OVER (ORDER BY d.date) AS BIGINT) AS total_users
FROM d LEFT JOIN c USING (date) ORDER BY d.date
