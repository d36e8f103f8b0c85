-- uses: clean_plays
SELECT listener_id, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
       strftime("date", '%Y-%m-%d') AS "date", time_hm, time_hm[1:2] AS time_h,
       ms_played, sec_played, min_played,
       nullif(COLUMNS('^(platform|conn_|master_|track_uri|episode_|audiobook_|reason_).*'), '')
           AS "\0",
       shuffle, skipped, offline,
       strftime(offline_timestamp, '%Y-%m-%d %H:%M:%S') AS offline_timestamp,
       offline_time_hm, offline_time_hm[1:2] AS offline_time_h, incognito_mode
FROM clean_plays
WHERE origin = 'stored'
