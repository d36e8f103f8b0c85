SELECT listener_id, ts, nullif(platform, '') AS platform, ms_played,
       nullif(COLUMNS('^(conn_|master_|track_uri|episode_|audiobook_|reason_).*'), '') AS "\0",
       shuffle, skipped, offline, offline_timestamp, incognito_mode
FROM extended_plays
