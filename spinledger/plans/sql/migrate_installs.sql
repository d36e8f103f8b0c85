-- uses: csv_records, import_stored_csv, transformation_history
WITH added AS (
    SELECT * EXCLUDE (file_id) FROM import_stored_csv EXCEPT SELECT * FROM extended_plays
), records AS (
    SELECT listener_id, count(*) FILTER (fits) AS n_records,
           count(*) FILTER (NOT fits) - count(DISTINCT file_id) AS n_rejected
    FROM csv_records GROUP BY listener_id
), held AS (
    SELECT listener_id, count(*) AS n_row, min(ts) AS first_played
    FROM (SELECT * FROM added UNION SELECT * FROM extended_plays) GROUP BY listener_id
), events AS (
    SELECT listener_id, count(*) AS n_events,
           max(update_timestamp) FILTER (status = 'success') AS last_updated
    FROM transformation_history GROUP BY listener_id
)
SELECT listener_id, coalesce(n_records, 0) AS n_records, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_new, 0) AS n_new, coalesce(n_row, 0) AS n_row, first_played,
       coalesce(n_events, 0) AS n_events, last_updated
FROM (SELECT listener_id FROM play_csv_files UNION SELECT listener_id FROM run_logs)
LEFT JOIN records USING (listener_id)
LEFT JOIN (SELECT listener_id, count(*) AS n_new FROM added GROUP BY 1) USING (listener_id)
LEFT JOIN held USING (listener_id)
LEFT JOIN events USING (listener_id)
