-- uses: dated_plays
SELECT listener_id, track_uri, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_plays
FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY ts, track_uri NULLS FIRST)
              - row_number() OVER (PARTITION BY listener_id, track_uri ORDER BY ts) AS run
    FROM (SELECT DISTINCT listener_id, ts, track_uri FROM dated_plays)
)
WHERE track_uri IS NOT NULL
GROUP BY listener_id, track_uri, run
HAVING count(*) > 1
