WITH owners AS (
    SELECT 'extended_plays' AS table_name, listener_id FROM extended_plays
    UNION ALL SELECT 'deliveries', listener_id FROM deliveries
    UNION ALL SELECT 'play_batches', listener_id FROM play_batches
    UNION ALL SELECT 'basic_plays', listener_id FROM basic_plays
    UNION ALL SELECT 'library_documents', listener_id FROM library_documents
    UNION ALL SELECT 'inbox_files', listener_id FROM inbox_files
    UNION ALL SELECT 'play_csv_files', listener_id FROM play_csv_files
    UNION ALL SELECT 'run_logs', listener_id FROM run_logs
    UNION ALL SELECT 'listener_settings', listener_id FROM listener_settings
), widths (table_name, n_col) AS (
    VALUES ('extended_plays', 23), ('deliveries', 3), ('play_batches', 25), ('basic_plays', 6),
           ('library_documents', 6), ('inbox_files', 6), ('play_csv_files', 3), ('run_logs', 5),
           ('listener_settings', 2)
)
SELECT table_name, count(listener_id) AS n_row, n_col::BIGINT AS n_col,
       count(DISTINCT listener_id) AS n_listeners
FROM widths LEFT JOIN owners USING (table_name)
GROUP BY table_name, n_col
