-- Distinct users with a listen on 2019-03-01.
SELECT COUNT(DISTINCT user_name) AS user_count
FROM listens
WHERE CAST(listened_at AS DATE) = DATE '2019-03-01'
