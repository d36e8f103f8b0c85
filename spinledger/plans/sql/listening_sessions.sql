-- uses: dated_plays
WITH heard AS (
    SELECT *, ts - to_milliseconds(ms_played) AS started FROM dated_plays WHERE ms_played > 0
), openings AS (
    SELECT listener_id, started,
           row_number() OVER (PARTITION BY listener_id ORDER BY started) AS session_no
    FROM (
        SELECT listener_id, started,
               max(max(ts)) OVER (PARTITION BY listener_id ORDER BY started
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
        FROM heard GROUP BY listener_id, started
    )
    WHERE latest_end IS NULL OR started > latest_end + INTERVAL 30 MINUTE
)
SELECT p.listener_id, session_no, min(p.started) AS session_start, max(ts) AS session_end,
       count(*) AS n_plays, count(*) FILTER (WHERE skipped) AS n_skipped,
       sum(ms_played)::BIGINT AS ms_played, count(DISTINCT artist) AS n_artists
FROM heard p ASOF JOIN openings o ON o.listener_id = p.listener_id AND p.started >= o.started
GROUP BY p.listener_id, session_no
