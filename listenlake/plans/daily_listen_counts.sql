-- Distinct listens per user and UTC day.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens)
SELECT user_name, CAST(listened_at AS DATE) AS date, COUNT(*) AS listens
FROM l GROUP BY user_name, CAST(listened_at AS DATE)
