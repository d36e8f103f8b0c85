-- uses: load_events
SELECT listener_id, table_name,
       max(event_time) FILTER (WHERE status = 'success') AS last_updated,
       max(event_time) FILTER (WHERE status = 'failed') AS last_failed,
       last(status ORDER BY event_time, status) = 'failed' AS is_failing
FROM load_events
WHERE table_name IS NOT NULL AND status IN ('success', 'failed') AND event_time IS NOT NULL
GROUP BY listener_id, table_name
