-- Per user: listens, distinct tracks and artists, active days, first and last listen.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens), t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1)
SELECT l.user_name, COUNT(*) AS listens, COUNT(DISTINCT l.recording_msid) AS tracks,
       COUNT(DISTINCT t.artist_msid) AS artists, COUNT(DISTINCT CAST(l.listened_at AS DATE)) AS active_days,
       MIN(l.listened_at) AS first_listen, MAX(l.listened_at) AS last_listen
FROM l LEFT JOIN t USING (recording_msid) GROUP BY l.user_name
