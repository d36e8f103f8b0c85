-- uses: dated_plays
WITH ranked AS (
    SELECT month, track, artist, count(*) AS cnt_stream, count(DISTINCT listener_id) AS n_listeners,
           row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, track, artist NULLS FIRST)
               AS chart_rank
    FROM dated_plays
    WHERE track IS NOT NULL
    GROUP BY month, track, artist
), moved AS (
    SELECT *, min(chart_rank) OVER w AS peak_rank,
           CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN lag(chart_rank) OVER w END
               AS previous_rank,
           month - to_months(count(*) FILTER (WHERE chart_rank <= 10) OVER w) AS run
    FROM ranked
    WINDOW w AS (PARTITION BY track, artist ORDER BY month)
)
SELECT strftime(month, '%Y-%m') AS year_month, chart_rank, track, artist, cnt_stream, n_listeners,
       previous_rank, peak_rank,
       row_number() OVER (PARTITION BY track, artist, run ORDER BY month) AS months_in_row
FROM moved
WHERE chart_rank <= 10
