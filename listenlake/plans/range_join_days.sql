-- Each day joined to the users active in its trailing seven days (NULL user when none).
WITH b AS (SELECT MIN(CAST(listened_at AS DATE)) lo, MAX(CAST(listened_at AS DATE)) hi FROM listens),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL),
ud AS (SELECT DISTINCT user_name, CAST(listened_at AS DATE) AS d FROM listens)
SELECT DISTINCT days.date, ud.user_name
FROM days LEFT JOIN ud ON ud.d BETWEEN days.date - INTERVAL 6 DAY AND days.date
