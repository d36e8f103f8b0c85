SELECT DISTINCT * EXCLUDE (source_file)
FROM (SELECT * FROM extended_plays UNION ALL BY NAME SELECT * FROM play_batches)
QUALIFY rank() OVER (
    PARTITION BY listener_id, ts, ms_played, track_uri, episode_uri, audiobook_chapter_uri
    ORDER BY delivery_id DESC NULLS LAST
) = 1
