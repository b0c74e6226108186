-- Distinct listens of every user.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens)
SELECT user_name, COUNT(*) AS listen_count FROM l GROUP BY user_name
