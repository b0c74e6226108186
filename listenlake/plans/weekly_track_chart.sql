-- Each week's hundred recordings with the most listeners, compared with all charts up to that week.
WITH plays AS (SELECT DISTINCT user_name, recording_msid, listened_at FROM listens),
weeks AS (SELECT CAST(date_trunc('week', listened_at) AS DATE) AS week_start, recording_msid,
                 COUNT(DISTINCT user_name) AS listeners, COUNT(*) AS listens FROM plays GROUP BY ALL),
chart AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY listeners DESC, listens DESC, recording_msid) AS position
          FROM weeks QUALIFY position <= 100),
names AS (SELECT recording_msid, FIRST(track_name ORDER BY created_at, track_name) AS track_name FROM tracks GROUP BY recording_msid)
SELECT c.week_start, c.position, c.recording_msid, ANY_VALUE(n.track_name) AS track_name, ANY_VALUE(c.listeners) AS listeners,
       ANY_VALUE(c.listens) AS listens, MAX(e.position) FILTER (e.week_start = c.week_start - 7) AS previous_position,
       MIN(e.position) AS peak_position, COUNT(*) AS weeks_on_chart
FROM chart c JOIN chart e ON e.recording_msid = c.recording_msid AND e.week_start <= c.week_start
LEFT JOIN names n ON n.recording_msid = c.recording_msid
GROUP BY c.week_start, c.position, c.recording_msid ORDER BY c.week_start, c.position
