-- uses: load_events
SELECT listener_id, table_name,
       max(event_time) FILTER (WHERE status = 'success') AS last_updated,
       max(event_time) AS last_attempt
FROM load_events
WHERE table_name IS NOT NULL
GROUP BY listener_id, table_name
