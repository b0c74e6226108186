-- Each user's three busiest days, earlier date first on ties.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens),
d AS (SELECT user_name, CAST(listened_at AS DATE) AS date, COUNT(*) AS n FROM l GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY n DESC, date) AS rn FROM d)
SELECT user_name AS "user", n AS number_of_listens, date
FROM r WHERE rn <= 3
ORDER BY "user", number_of_listens DESC, date
