-- uses: dated_plays
WITH openings AS (
    SELECT listener_id, ts AS first_ts
    FROM (SELECT DISTINCT listener_id, ts FROM dated_plays)
    QUALIFY count(*) OVER (PARTITION BY listener_id ORDER BY ts
                           RANGE INTERVAL 30 MINUTE PRECEDING) = 1
)
SELECT p.listener_id, first_ts, max(ts) AS last_ts, count(*) AS n_plays,
       count(*) FILTER (WHERE skipped) AS n_skipped,
       coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0)::BIGINT AS ms_played
FROM dated_plays p ASOF JOIN openings o ON o.listener_id = p.listener_id AND p.ts >= o.first_ts
GROUP BY p.listener_id, first_ts
