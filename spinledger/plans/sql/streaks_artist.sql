-- uses: artist_months
SELECT listener_id, strftime(month, '%Y-%m') AS year_month, artist,
       CASE WHEN month = list_min(charted) THEN 'FIRST STREAM'
            WHEN list_contains(charted, (month - INTERVAL 1 MONTH)::DATE) THEN 'STREAKS'
            ELSE 'NO STREAKS' END AS streak_status
FROM (SELECT *, list(month) OVER (PARTITION BY listener_id, artist) AS charted
      FROM artist_months WHERE place <= 10)
