SELECT DISTINCT listener_id,
       CASE WHEN starts_with(source_file, 'Streaming_History_Audio') THEN 'audio'
            WHEN starts_with(source_file, 'Streaming_History_Video') THEN 'video'
            ELSE 'other' END AS media_kind,
       * EXCLUDE (delivery_id, listener_id, source_file)
FROM play_batches
