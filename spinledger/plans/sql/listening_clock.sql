SELECT listener_id, isodow(ts + INTERVAL 7 HOUR) AS weekday, hour(ts + INTERVAL 7 HOUR) AS time_h,
       count(*) AS n_plays, sum(ms_played) / 60000 AS min_played,
       sum(ms_played) / sum(sum(ms_played)) OVER (PARTITION BY listener_id) AS time_share
FROM extended_plays
WHERE ts IS NOT NULL AND ms_played > 0
GROUP BY 1, 2, 3
