-- uses: load_events
WITH loads AS (
    SELECT listener_id, table_name, count(*) AS n_loads,
           count(*) FILTER (WHERE status = 'failed') AS n_failed,
           string_agg(status[1], '' ORDER BY event_time, status) AS outcomes,
           list(n_row ORDER BY event_time, n_row)
               FILTER (WHERE status = 'success' AND n_row IS NOT NULL) AS sizes
    FROM (SELECT DISTINCT * EXCLUDE (run_id, event_no, job_run_date) FROM load_events)
    WHERE table_name IS NOT NULL AND status IN ('success', 'failed') AND event_time IS NOT NULL
    GROUP BY listener_id, table_name
)
SELECT listener_id, table_name, n_loads, n_failed,
       list_max([length(run) FOR run IN string_split(outcomes, 's')]) AS longest_failure_run,
       coalesce(len([i FOR i IN range(1, len(sizes)) IF sizes[i + 1] < sizes[i]]), 0) AS n_shrinks,
       sizes[-1] AS last_n_row
FROM loads
