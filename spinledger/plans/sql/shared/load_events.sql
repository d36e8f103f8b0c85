-- The events of all history documents, with their time and logged size where readable.
SELECT run_id, event_no, listener_id, job_run_date, e.*,
       CASE WHEN regexp_full_match(e.update_timestamp,
                                   '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN try_cast(e.update_timestamp AS TIMESTAMP) END AS event_time,
       CASE WHEN json_type(size, '$.n_row') LIKE '%BIGINT'
            THEN try_cast(size->>'$.n_row' AS BIGINT) END AS n_row,
       CASE WHEN json_type(size, '$.n_col') LIKE '%BIGINT'
            THEN try_cast(size->>'$.n_col' AS BIGINT) END AS n_col
FROM (
    SELECT *, (CASE WHEN json_valid(e.message) THEN e.message END)::JSON AS size
    FROM (SELECT *, unnest(table_history) AS e, generate_subscripts(table_history, 1) AS event_no
          FROM run_logs)
    WHERE e IS NOT NULL
)
