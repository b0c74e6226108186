-- Weekly retention by the Monday-based week of each user's first listen.
WITH w AS (SELECT DISTINCT user_name, CAST(date_trunc('week', listened_at) AS DATE) AS week FROM listens),
c AS (SELECT user_name, MIN(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1),
last AS (SELECT MAX(week) AS lw FROM w),
grid AS (SELECT s.cohort_week, s.cohort_size, CAST(unnest(generate_series(0, CAST((lw - s.cohort_week) / 7 AS BIGINT))) AS INTEGER) AS week_offset FROM s, last),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS n
      FROM w JOIN c USING (user_name) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, g.cohort_size, COALESCE(a.n, 0) AS active_users,
       CAST(COALESCE(a.n, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN a USING (cohort_week, week_offset) ORDER BY 1, 2
