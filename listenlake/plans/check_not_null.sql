-- NULL counts of the eleven required columns.
SELECT 'artists' AS table_name, 'artist_msid' AS column_name, COUNT(*) FILTER (WHERE artist_msid IS NULL) AS null_count, COUNT(*) AS row_count FROM artists
UNION ALL SELECT 'artists', 'artist_name', COUNT(*) FILTER (WHERE artist_name IS NULL), COUNT(*) FROM artists
UNION ALL SELECT 'releases', 'release_msid', COUNT(*) FILTER (WHERE release_msid IS NULL), COUNT(*) FROM releases
UNION ALL SELECT 'tracks', 'recording_msid', COUNT(*) FILTER (WHERE recording_msid IS NULL), COUNT(*) FROM tracks
UNION ALL SELECT 'tracks', 'track_name', COUNT(*) FILTER (WHERE track_name IS NULL), COUNT(*) FROM tracks
UNION ALL SELECT 'tracks', 'artist_msid', COUNT(*) FILTER (WHERE artist_msid IS NULL), COUNT(*) FROM tracks
UNION ALL SELECT 'track_tags', 'recording_msid', COUNT(*) FILTER (WHERE recording_msid IS NULL), COUNT(*) FROM track_tags
UNION ALL SELECT 'track_tags', 'tag', COUNT(*) FILTER (WHERE tag IS NULL), COUNT(*) FROM track_tags
UNION ALL SELECT 'listens', 'user_name', COUNT(*) FILTER (WHERE user_name IS NULL), COUNT(*) FROM listens
UNION ALL SELECT 'listens', 'recording_msid', COUNT(*) FILTER (WHERE recording_msid IS NULL), COUNT(*) FROM listens
UNION ALL SELECT 'listens', 'listened_at', COUNT(*) FILTER (WHERE listened_at IS NULL), COUNT(*) FROM listens
