-- The ten most played artists through the track table.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens), t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1),
c AS (SELECT t.artist_msid, COUNT(*) AS listens, COUNT(DISTINCT l.user_name) AS listeners
      FROM l JOIN t USING (recording_msid) GROUP BY 1),
a AS (SELECT artist_msid, MIN(artist_name) AS artist_name FROM artists GROUP BY 1)
SELECT c.artist_msid, a.artist_name, c.listens, c.listeners
FROM c LEFT JOIN a USING (artist_msid) ORDER BY listens DESC, artist_msid LIMIT 10
