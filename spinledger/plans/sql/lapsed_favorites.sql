-- uses: artist_months
SELECT listener_id, artist, count(*) FILTER (WHERE place <= 10) AS months_charted,
       min(place) AS best_rank, sum(cnt_stream)::BIGINT AS cnt_stream,
       max(last_played) AS last_played,
       date_diff('month', max(month), max(max(month)) OVER (PARTITION BY listener_id))
           AS months_idle
FROM artist_months
GROUP BY listener_id, artist
QUALIFY months_charted > 0 AND months_idle >= 3
