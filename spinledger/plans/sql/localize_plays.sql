-- uses: local_plays
SELECT listener_id, ts, ms_played, track_uri, offset_minutes, local_ts::DATE AS "date",
       strftime(local_ts, '%H:%M') AS time_hm, hour(local_ts) AS time_h
FROM local_plays
WHERE ms_played <> 0
