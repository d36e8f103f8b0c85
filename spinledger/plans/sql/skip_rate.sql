SELECT listener_id, COLUMNS('^master_metadata'),
       count(*) FILTER (WHERE skipped) AS count_skipped,
       count(*) FILTER (WHERE NOT skipped) AS count_unskipped,
       count(*) AS count_total,
       avg((skipped IS TRUE)::INT) AS skip_rate
FROM extended_plays
WHERE master_metadata_album_artist_name IS NOT NULL
GROUP BY ALL
