-- Raw plays that have a time, with short names and their UTC month and day.
SELECT *,
       master_metadata_track_name AS track,
       master_metadata_album_artist_name AS artist,
       date_trunc('month', ts)::DATE AS month,
       ts::DATE AS day
FROM extended_plays
WHERE ts IS NOT NULL
