-- uses: artist_months
WITH calendar AS (
    SELECT listener_id, artist, first_month,
           unnest(generate_series(first_month, as_of, INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT listener_id, artist, min(month) AS first_month, max(max(month)) OVER () AS as_of
          FROM artist_months GROUP BY listener_id, artist)
)
SELECT c.listener_id, strftime(c.month, '%Y-%m') AS year_month, c.artist AS artist_name,
       coalesce(m.cnt_stream, 0) AS cnt_stream,
       CASE WHEN c.month = c.first_month THEN 'FIRST STREAM'
            WHEN m.month IS NULL THEN 'CHURN'
            WHEN b.month IS NULL THEN 'REACTIVATED'
            ELSE 'ACTIVE' END AS status
FROM calendar c
LEFT JOIN artist_months m
       ON m.listener_id = c.listener_id AND m.artist = c.artist AND m.month = c.month
LEFT JOIN artist_months b
       ON b.listener_id = c.listener_id AND b.artist = c.artist
      AND b.month = c.month - INTERVAL 1 MONTH
