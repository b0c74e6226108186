-- Exact number of distinct users.
SELECT COUNT(DISTINCT user_name) AS user_count FROM listens
