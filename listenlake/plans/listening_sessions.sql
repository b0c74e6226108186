-- Sessions per user: a gap of more than thirty minutes starts a new one.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens),
p AS (SELECT *, LAG(listened_at) OVER (PARTITION BY user_name ORDER BY listened_at) AS prev FROM l),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR listened_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_name ORDER BY listened_at ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_name, MIN(listened_at) AS session_start, MAX(listened_at) AS session_end, COUNT(*) AS listens,
       COUNT(DISTINCT recording_msid) AS tracks
FROM s GROUP BY user_name, sid
