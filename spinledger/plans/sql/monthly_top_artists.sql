-- uses: artist_months
SELECT listener_id, strftime(month, '%Y-%m') AS year_month, place AS chart_rank, artist, cnt_stream,
       cnt_stream / sum(cnt_stream) OVER (PARTITION BY listener_id, month) AS play_share
FROM artist_months
QUALIFY place <= 10
