-- The cleaning at +7 hours, of the 'stored' plays and of the distinct 'delivered' ones.
WITH plays AS (
    SELECT 'stored' AS origin, * FROM extended_plays
    UNION ALL BY NAME
    SELECT DISTINCT 'delivered' AS origin, * EXCLUDE (delivery_id, source_file) FROM play_batches
), shifted AS (
    SELECT *,
           ts + INTERVAL 7 HOUR AS local_ts,
           CASE WHEN offline_timestamp::HUGEINT + 25200 BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp((offline_timestamp + 25200) * 1000000) END AS offline_ts
    FROM plays
    WHERE ms_played <> 0
)
SELECT origin, listener_id, ts AS "timestamp", local_ts::DATE AS "date",
       strftime(local_ts, '%H:%M') AS time_hm, hour(local_ts) AS time_h,
       ms_played, ms_played / 1000 AS sec_played, ms_played / 60000 AS min_played,
       * EXCLUDE (origin, listener_id, ts, ms_played, offline_timestamp, incognito_mode,
                  local_ts, offline_ts),
       offline_ts AS offline_timestamp, strftime(offline_ts, '%H:%M') AS offline_time_hm,
       hour(offline_ts) AS offline_time_h, incognito_mode
FROM shifted
