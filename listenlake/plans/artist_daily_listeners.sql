-- Distinct listeners and listens per artist per day.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens), t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1)
SELECT t.artist_msid, CAST(l.listened_at AS DATE) AS date, COUNT(DISTINCT l.user_name) AS listeners, COUNT(*) AS listens
FROM l JOIN t USING (recording_msid) GROUP BY 1, 2
