-- First and last listen dates.
SELECT MIN(CAST(listened_at AS DATE)) AS first_date, MAX(CAST(listened_at AS DATE)) AS last_date FROM listens
