-- uses: play_periods
WITH charted AS (
    SELECT listener_id, track, label, n
    FROM play_periods
    WHERE period = 'Monthly' AND track IS NOT NULL
    GROUP BY listener_id, track, label, n
    QUALIFY row_number() OVER (PARTITION BY listener_id, n ORDER BY count(*) DESC, track) <= 10
), runs AS (
    SELECT listener_id, track, list(label ORDER BY n) AS months
    FROM (SELECT *, n - row_number() OVER (PARTITION BY listener_id, track ORDER BY n) AS run
          FROM charted)
    GROUP BY listener_id, track, run
)
SELECT listener_id, track, len(months) - 1 AS cnt_month_streaks,
       min(months[1]) AS streak_date_start, max(months[-1]) AS streak_date_end
FROM runs
WHERE len(months) > 1
GROUP BY ALL
