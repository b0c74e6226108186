-- Every distinct listen with its track, artist and release attributes.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens), t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1),
a AS (SELECT artist_msid, MIN(artist_name) AS artist_name FROM artists GROUP BY 1),
r AS (SELECT release_msid, arg_min(release_name, created_at) AS release_name FROM releases GROUP BY 1)
SELECT l.user_name, l.recording_msid, l.listened_at, t.track_name, t.artist_msid, t.release_msid, t.tracknumber,
       a.artist_name, r.release_name
FROM l LEFT JOIN t USING (recording_msid) LEFT JOIN a ON a.artist_msid = t.artist_msid
LEFT JOIN r ON r.release_msid = t.release_msid
