-- Each user's longest run of consecutive active days, the earliest among equals.
WITH d AS (SELECT DISTINCT user_name, CAST(listened_at AS DATE) AS date FROM listens),
g AS (SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY date) AS INTEGER) AS grp FROM d),
r AS (SELECT user_name, CAST(COUNT(*) AS INTEGER) AS streak_days, MIN(date) AS streak_start, MAX(date) AS streak_end
      FROM g GROUP BY user_name, grp),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY streak_days DESC, streak_start) AS rn FROM r)
SELECT user_name, streak_days, streak_start, streak_end FROM k WHERE rn = 1
