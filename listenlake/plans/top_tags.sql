-- The twenty tags with the most listens, each listen once per tag of its recording.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens),
tg AS (SELECT DISTINCT recording_msid, tag FROM track_tags WHERE tag IS NOT NULL)
SELECT tg.tag, COUNT(*) AS listens, COUNT(DISTINCT l.recording_msid) AS recordings
FROM l JOIN tg USING (recording_msid) GROUP BY tg.tag ORDER BY listens DESC, tag LIMIT 20
