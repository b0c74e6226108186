-- Active users and listens per calendar month, every month included.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens),
k AS (SELECT *, CAST(date_trunc('month', listened_at) AS DATE) AS m FROM l),
b AS (SELECT MIN(m) lo, MAX(m) hi FROM k),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b WHERE lo IS NOT NULL),
c AS (SELECT m AS month, COUNT(DISTINCT user_name) AS a, COUNT(*) AS n FROM k GROUP BY 1)
SELECT d.month, COALESCE(a, 0) AS active_users, COALESCE(n, 0) AS listens
FROM d LEFT JOIN c USING (month) ORDER BY d.month
