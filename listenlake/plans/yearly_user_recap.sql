-- Per user and year: listens, favourite recording, artist and tag, newly played artists, busiest date.
WITH l AS (SELECT DISTINCT user_name, recording_msid, listened_at, YEAR(listened_at) AS year, CAST(listened_at AS DATE) AS date FROM listens),
t AS (SELECT recording_msid, artist_msid FROM tracks
      QUALIFY ROW_NUMBER() OVER (PARTITION BY recording_msid ORDER BY created_at, track_name) = 1),
a AS (SELECT user_name, year, artist_msid, COUNT(*) AS n FROM l JOIN t USING (recording_msid) GROUP BY ALL),
r AS (SELECT user_name, year, recording_msid, COUNT(*) AS n FROM l GROUP BY ALL),
g AS (SELECT user_name, year, tag, COUNT(*) AS n FROM l JOIN (SELECT DISTINCT recording_msid, tag FROM track_tags WHERE tag IS NOT NULL)
      USING (recording_msid) GROUP BY ALL),
d AS (SELECT user_name, year, date, COUNT(*) AS n FROM l GROUP BY ALL),
ra AS (SELECT * FROM a QUALIFY ROW_NUMBER() OVER (PARTITION BY user_name, year ORDER BY n DESC, artist_msid) = 1),
rr AS (SELECT * FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY user_name, year ORDER BY n DESC, recording_msid) = 1),
rg AS (SELECT * FROM g QUALIFY ROW_NUMBER() OVER (PARTITION BY user_name, year ORDER BY n DESC, tag) = 1),
rd AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY user_name, year ORDER BY n DESC, date) = 1),
f AS (SELECT user_name, year, COUNT(*) AS new_artists FROM (SELECT user_name, artist_msid, MIN(year) AS year FROM a GROUP BY ALL) GROUP BY ALL)
SELECT l.user_name, CAST(l.year AS INT) AS year, COUNT(*) AS listens, ANY_VALUE(rr.recording_msid) AS top_recording,
       ANY_VALUE(ra.artist_msid) AS top_artist,
       ANY_VALUE((SELECT MIN(artist_name) FROM artists WHERE artists.artist_msid = ra.artist_msid)) AS top_artist_name,
       ANY_VALUE(rg.tag) AS top_tag, COALESCE(ANY_VALUE(f.new_artists), 0) AS new_artists, ANY_VALUE(rd.date) AS busiest_date
FROM l JOIN rr USING (user_name, year) JOIN rd USING (user_name, year) LEFT JOIN ra USING (user_name, year)
LEFT JOIN rg USING (user_name, year) LEFT JOIN f USING (user_name, year)
GROUP BY l.user_name, l.year
