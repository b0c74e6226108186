-- Users active in the trailing seven days of every day between the first and last listen.
WITH b AS (SELECT MIN(CAST(listened_at AS DATE)) AS lo, MAX(CAST(listened_at AS DATE)) AS hi FROM listens),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo IS NOT NULL),
ud AS (SELECT DISTINCT user_name, CAST(listened_at AS DATE) AS d FROM listens),
a AS (SELECT days.d, COUNT(DISTINCT ud.user_name) AS n
      FROM days LEFT JOIN ud ON ud.d BETWEEN days.d - INTERVAL 6 DAY AND days.d
      GROUP BY days.d),
tot AS (SELECT COUNT(DISTINCT user_name) AS total FROM listens)
SELECT CAST(a.d AS TIMESTAMP) AS date, a.n AS number_active_users,
       CAST(a.n AS DOUBLE) * 100.0 / CAST(tot.total AS DOUBLE) AS percentage_active_users
FROM a, tot
ORDER BY date
