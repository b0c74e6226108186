-- Stored listens with a track row, titled by the earliest-stored row.
WITH t AS (SELECT recording_msid, track_name FROM (
  SELECT recording_msid, track_name,
         ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name) AS rn FROM tracks) WHERE rn = 1)
SELECT l.user_name, l.recording_msid, l.listened_at, t.track_name FROM listens l JOIN t USING (recording_msid)
