-- Each listener's plays per month and artist, ranked within the month.
-- uses: dated_plays
SELECT listener_id, month, artist, count(*) AS cnt_stream, max(ts) AS last_played,
       row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, artist) AS place
FROM dated_plays
WHERE artist IS NOT NULL
GROUP BY listener_id, month, artist
