-- Active users and listens per Monday-based week, every week included.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens),
k AS (SELECT *, CAST(date_trunc('week', listened_at) AS DATE) AS w FROM l),
b AS (SELECT MIN(w) lo, MAX(w) hi FROM k),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM b WHERE lo IS NOT NULL),
c AS (SELECT w AS week_start, COUNT(DISTINCT user_name) AS a, COUNT(*) AS n FROM k GROUP BY 1)
SELECT d.week_start, COALESCE(a, 0) AS active_users, COALESCE(n, 0) AS listens
FROM d LEFT JOIN c USING (week_start) ORDER BY d.week_start
