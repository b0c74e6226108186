-- Every day from the first to the last listen date.
WITH b AS (SELECT MIN(CAST(listened_at AS DATE)) lo, MAX(CAST(listened_at AS DATE)) hi FROM listens)
SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL ORDER BY 1
