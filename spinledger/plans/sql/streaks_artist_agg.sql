-- uses: play_periods
WITH entries AS (
    SELECT DISTINCT * FROM play_periods WHERE track IS NOT NULL
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY listener_id, period, track ORDER BY n) AS run
    FROM (SELECT DISTINCT listener_id, period, track, n FROM entries)
), kept AS (
    SELECT * FROM entries JOIN runs USING (listener_id, period, track, n)
    QUALIFY row_number() OVER (PARTITION BY listener_id, period, track, run
                               ORDER BY n, artist NULLS FIRST) > 1
)
SELECT listener_id, period, track, artist,
       dense_rank() OVER (series ORDER BY run) AS nth_streak,
       count(*) AS cnt_streaks, min(label) AS streak_start_date, max(label) AS streak_end_date,
       row_number() OVER (series ORDER BY count(*) DESC, run, artist NULLS FIRST) AS streak_rank
FROM kept
GROUP BY listener_id, period, track, artist, run
WINDOW series AS (PARTITION BY listener_id, period, track)
