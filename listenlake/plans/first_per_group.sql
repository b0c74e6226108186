-- Each user's earliest listen, ties by recording id.
SELECT user_name, recording_msid, listened_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY listened_at, recording_msid) AS rn FROM listens)
WHERE rn = 1
