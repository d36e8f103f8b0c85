WITH plays AS (
    SELECT *, 0 AS added FROM extended_plays
    UNION ALL
    SELECT *, 1 FROM (SELECT * EXCLUDE (delivery_id, source_file) FROM play_batches
                      EXCEPT SELECT * FROM extended_plays)
)
SELECT listener_id, COLUMNS('^master_metadata'),
       count(*) FILTER (WHERE skipped) AS count_skipped,
       count(*) FILTER (WHERE NOT skipped) AS count_unskipped,
       count(*) AS count_total,
       avg((skipped IS TRUE)::INT) AS skip_rate,
       sum(added)::BIGINT AS count_added
FROM plays
WHERE master_metadata_album_artist_name IS NOT NULL
GROUP BY ALL
