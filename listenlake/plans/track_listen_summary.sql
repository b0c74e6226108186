-- Per recording in listens: plays, listeners, first and last play, title.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens), t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1)
SELECT l.recording_msid, t.track_name, COUNT(*) AS listens, COUNT(DISTINCT l.user_name) AS listeners,
       MIN(l.listened_at) AS first_listen, MAX(l.listened_at) AS last_listen
FROM l LEFT JOIN t USING (recording_msid) GROUP BY l.recording_msid, t.track_name
