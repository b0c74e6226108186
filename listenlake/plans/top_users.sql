-- The ten users with the most distinct listens, ties by name.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens)
SELECT user_name, COUNT(*) AS listen_count
FROM l
GROUP BY user_name
ORDER BY listen_count DESC, user_name
LIMIT 10
