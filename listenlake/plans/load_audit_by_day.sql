-- Rows stored per table per load day.
SELECT 'artists' AS table_name, CAST(created_at AS DATE) AS load_date, COUNT(*) AS rows FROM artists WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'releases', CAST(created_at AS DATE), COUNT(*) FROM releases WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'tracks', CAST(created_at AS DATE), COUNT(*) FROM tracks WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'track_tags', CAST(created_at AS DATE), COUNT(*) FROM track_tags WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'listens', CAST(created_at AS DATE), COUNT(*) FROM listens WHERE created_at IS NOT NULL GROUP BY 2
