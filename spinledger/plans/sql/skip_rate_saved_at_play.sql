WITH libraries AS (
    SELECT listener_id, exported_at, [t.uri FOR t IN tracks] AS uris
    FROM library_documents
    WHERE tracks IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY listener_id, exported_at)
)
SELECT p.listener_id,
       CASE WHEN uris IS NULL THEN 'no library'
            WHEN list_contains(uris, track_uri) THEN 'saved' ELSE 'not saved' END AS library_state,
       count(*) FILTER (WHERE skipped) AS count_skipped,
       count(*) FILTER (WHERE NOT skipped) AS count_unskipped,
       count(*) AS count_total,
       avg((skipped IS TRUE)::INT) AS skip_rate
FROM (SELECT * FROM extended_plays WHERE ts IS NOT NULL AND track_uri IS NOT NULL) p
ASOF LEFT JOIN libraries l ON l.listener_id = p.listener_id AND p.ts >= l.exported_at
GROUP BY 1, 2
