WITH heard AS (
    SELECT listener_id, (ts + INTERVAL 7 HOUR)::DATE AS day, count(*) AS n, sum(ms_played) AS ms
    FROM extended_plays
    WHERE ts IS NOT NULL AND ms_played > 0
    GROUP BY ALL
), calendar AS (
    SELECT listener_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM heard
    GROUP BY listener_id
)
SELECT listener_id, day AS "date", coalesce(n, 0) AS n_plays, coalesce(ms, 0)::BIGINT AS ms_played,
       coalesce(sum(ms) OVER (w RANGE INTERVAL 6 DAY PRECEDING), 0)::BIGINT AS ms_last_7_days,
       day - coalesce(max(day) FILTER (WHERE n IS NULL) OVER w, min(day) OVER w - 1) AS day_streak,
       day - max(day) FILTER (WHERE n > 0) OVER w AS days_idle
FROM calendar LEFT JOIN heard USING (listener_id, day)
WINDOW w AS (PARTITION BY listener_id ORDER BY day)
