-- uses: dated_plays
SELECT listener_id, strftime(month, '%Y-%m') AS year_month,
       row_number() OVER (PARTITION BY listener_id, month
                          ORDER BY count(*) DESC, track, artist NULLS FIRST) AS chart_rank,
       track, artist, count(*) AS cnt_stream
FROM dated_plays
WHERE track IS NOT NULL
GROUP BY listener_id, month, track, artist
QUALIFY chart_rank <= 10
