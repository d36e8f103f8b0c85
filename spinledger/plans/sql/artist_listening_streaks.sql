-- uses: play_periods
WITH runs AS (
    SELECT listener_id, period, artist, min(n) AS first_n, list(label ORDER BY n) AS labels
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY listener_id, period, artist ORDER BY n) AS run
        FROM (SELECT DISTINCT * EXCLUDE (track) FROM play_periods WHERE artist IS NOT NULL)
    )
    GROUP BY listener_id, period, artist, run
)
SELECT listener_id, period, artist,
       row_number() OVER (series ORDER BY first_n) AS nth_streak,
       len(labels) - 1 AS cnt_streaks,
       labels[2] AS streak_start_date, labels[-1] AS streak_end_date,
       row_number() OVER (series ORDER BY len(labels) DESC, first_n) AS streak_rank
FROM runs
WHERE len(labels) > 1
WINDOW series AS (PARTITION BY listener_id, period, artist)
