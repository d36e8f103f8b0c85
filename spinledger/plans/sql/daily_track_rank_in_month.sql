-- uses: dated_plays
SELECT listener_id, strftime(month, '%Y-%m') AS year_month, day AS "date", track, artist,
       count(*) AS cnt_stream,
       row_number() OVER (PARTITION BY listener_id, month
                          ORDER BY count(*) DESC, track, artist NULLS FIRST, day) AS month_rank
FROM dated_plays
WHERE track IS NOT NULL
GROUP BY listener_id, month, day, track, artist
