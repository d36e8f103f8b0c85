SELECT grain, master_metadata_album_artist_name AS artist,
       CASE WHEN grain <> 'artist' THEN master_metadata_album_album_name END AS album,
       CASE WHEN grain = 'track' THEN master_metadata_track_name END AS track,
       count(*) FILTER (WHERE skipped) AS count_skipped,
       count(*) FILTER (WHERE NOT skipped) AS count_unskipped,
       count(*) AS count_total,
       avg((skipped IS TRUE)::INT) AS skip_rate,
       count(DISTINCT listener_id) AS n_listeners
FROM (SELECT *, unnest(['artist', 'album', 'track']) AS grain FROM extended_plays)
WHERE master_metadata_album_artist_name IS NOT NULL
GROUP BY 1, 2, 3, 4
