-- Child values with no parent row, per link.
SELECT 'tracks.artist_msid' AS link, c.artist_msid AS value, COUNT(*) AS row_count FROM tracks c
WHERE c.artist_msid IS NOT NULL AND c.artist_msid NOT IN (SELECT artist_msid FROM artists WHERE artist_msid IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'tracks.release_msid', c.release_msid, COUNT(*) FROM tracks c
WHERE c.release_msid IS NOT NULL AND c.release_msid NOT IN (SELECT release_msid FROM releases WHERE release_msid IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'track_tags.recording_msid', c.recording_msid, COUNT(*) FROM track_tags c
WHERE c.recording_msid IS NOT NULL AND c.recording_msid NOT IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'listens.recording_msid', c.recording_msid, COUNT(*) FROM listens c
WHERE c.recording_msid IS NOT NULL AND c.recording_msid NOT IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL) GROUP BY 2
