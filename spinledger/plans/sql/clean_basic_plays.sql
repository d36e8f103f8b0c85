SELECT listener_id,
       CASE WHEN length(endtime) = 16 THEN try_strptime(endtime, '%Y-%m-%d %H:%M') END AS end_ts,
       (end_ts + INTERVAL 7 HOUR)::DATE AS end_date,
       strftime(end_ts + INTERVAL 7 HOUR, '%H:%M') AS end_time_hm,
       hour(end_ts + INTERVAL 7 HOUR) AS end_time_h,
       artistname AS artist_name, trackname AS track_name,
       msplayed AS ms_played, msplayed / 1000 AS sec_played, msplayed / 60000 AS min_played
FROM basic_plays
WHERE msplayed <> 0
