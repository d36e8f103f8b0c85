-- uses: load_events
SELECT run_id, event_no, listener_id,
       CASE WHEN regexp_full_match(job_run_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(job_run_date AS DATE) END AS job_run_date,
       event_time AS update_timestamp, event, table_name, status, state, message, n_row, n_col
FROM load_events
