-- uses: dated_plays
WITH neighbours AS (
    SELECT ts, track_uri, lead(ts) OVER w AS next_ts, lead(track_uri) OVER w AS next_track_uri
    FROM (SELECT DISTINCT listener_id, ts, track_uri FROM dated_plays WHERE track_uri IS NOT NULL)
    WINDOW w AS (PARTITION BY listener_id ORDER BY ts, track_uri)
)
SELECT track_uri,
       row_number() OVER (PARTITION BY track_uri ORDER BY count(*) DESC, next_track_uri)
           AS next_rank,
       next_track_uri, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY track_uri) AS transition_share
FROM neighbours
WHERE next_track_uri <> track_uri AND next_ts <= ts + INTERVAL 30 MINUTE
GROUP BY track_uri, next_track_uri
QUALIFY next_rank <= 3
