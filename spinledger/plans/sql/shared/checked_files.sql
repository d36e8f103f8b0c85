-- Delivered files with their kind, and their JSON as document if it has the shape of that kind.
WITH parsed AS (
    SELECT file_id, listener_id, delivery_id,
           CASE WHEN folder = 'extended_stream_history'
                     AND starts_with(file_name, 'Streaming_History') THEN 'extended'
                WHEN folder = 'stream_history'
                     AND starts_with(file_name, 'StreamingHistory_music') THEN 'basic'
                WHEN folder = 'metadata' AND file_name = 'YourLibrary.json' THEN 'library'
                ELSE 'other' END AS kind,
           (CASE WHEN json_valid(content) THEN content END)::JSON AS body
    FROM inbox_files
)
SELECT * EXCLUDE (body),
       CASE WHEN kind = 'library' AND json_type(body) = 'OBJECT' THEN body
            WHEN kind IN ('extended', 'basic') AND json_type(body) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN body END AS document
FROM parsed
