-- The ten most played recordings, with titles from the earliest-stored track row.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens), t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1),
c AS (SELECT recording_msid, COUNT(*) AS listens, COUNT(DISTINCT user_name) AS listeners FROM l GROUP BY 1)
SELECT c.recording_msid, t.track_name, c.listens, c.listeners
FROM c LEFT JOIN t USING (recording_msid) ORDER BY listens DESC, recording_msid LIMIT 10
