-- Each user's three most played artists.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens), t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1),
c AS (SELECT l.user_name, t.artist_msid, COUNT(*) AS listens FROM l JOIN t USING (recording_msid) GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY listens DESC, artist_msid) AS INTEGER) AS rank FROM c)
SELECT user_name, rank, artist_msid, listens FROM r WHERE rank <= 3
