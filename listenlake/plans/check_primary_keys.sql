-- Repeated or NULL primary keys in the five stored tables.
SELECT 'artists' AS table_name, [CAST(artist_msid AS VARCHAR)] AS key_value, COUNT(*) AS row_count,
       artist_msid IS NULL AS has_null
FROM artists GROUP BY artist_msid HAVING COUNT(*) > 1 OR artist_msid IS NULL
UNION ALL
SELECT 'releases', [CAST(release_msid AS VARCHAR)], COUNT(*), release_msid IS NULL
FROM releases GROUP BY release_msid HAVING COUNT(*) > 1 OR release_msid IS NULL
UNION ALL
SELECT 'tracks', [CAST(recording_msid AS VARCHAR)], COUNT(*), recording_msid IS NULL
FROM tracks GROUP BY recording_msid HAVING COUNT(*) > 1 OR recording_msid IS NULL
UNION ALL
SELECT 'track_tags', [recording_msid, tag], COUNT(*), recording_msid IS NULL OR tag IS NULL
FROM track_tags GROUP BY recording_msid, tag HAVING COUNT(*) > 1 OR recording_msid IS NULL OR tag IS NULL
UNION ALL
SELECT 'listens', [strftime(listened_at, '%Y-%m-%d %H:%M:%S'), recording_msid, user_name], COUNT(*),
       listened_at IS NULL OR recording_msid IS NULL OR user_name IS NULL
FROM listens GROUP BY listened_at, recording_msid, user_name
HAVING COUNT(*) > 1 OR listened_at IS NULL OR recording_msid IS NULL OR user_name IS NULL
