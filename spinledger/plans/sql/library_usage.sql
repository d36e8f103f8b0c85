WITH saved AS (
    SELECT DISTINCT listener_id, unnest(tracks).uri AS track_uri
    FROM (SELECT * FROM library_documents WHERE tracks IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY listener_id
                                     ORDER BY exported_at DESC, delivery_id DESC) = 1)
)
SELECT listener_id, track_uri, count(ms_played) AS n_plays,
       count(*) FILTER (WHERE skipped) AS n_skipped,
       coalesce(sum(ms_played), 0)::BIGINT AS ms_played, max(ts) AS last_played
FROM saved
LEFT JOIN (SELECT * FROM extended_plays WHERE ms_played > 0) USING (listener_id, track_uri)
WHERE track_uri IS NOT NULL
GROUP BY listener_id, track_uri
