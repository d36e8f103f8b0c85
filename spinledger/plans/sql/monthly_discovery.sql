-- uses: artist_months
SELECT listener_id, strftime(month, '%Y-%m') AS year_month, sum(cnt_stream)::BIGINT AS cnt_stream,
       count(*) AS n_artists, count(*) FILTER (WHERE is_new) AS n_new_artists,
       coalesce(sum(play_share) FILTER (WHERE is_new), 0) AS new_play_share,
       sum(play_share * play_share) AS concentration
FROM (
    SELECT *, cnt_stream / sum(cnt_stream) OVER (PARTITION BY listener_id, month) AS play_share,
           row_number() OVER (PARTITION BY listener_id, artist ORDER BY month) = 1 AS is_new
    FROM artist_months
)
GROUP BY listener_id, month
