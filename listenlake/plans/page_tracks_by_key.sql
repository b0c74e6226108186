-- The first page of 10000 deduplicated tracks in key order.
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name, artist_msid, release_msid) AS rn FROM tracks) WHERE rn = 1)
SELECT recording_msid, track_name, artist_msid, release_msid, recording_mbid, release_group_mbid, isrc, spotify_id,
       tracknumber, track_mbid, created_at
FROM t ORDER BY recording_msid LIMIT 10000 OFFSET 0
