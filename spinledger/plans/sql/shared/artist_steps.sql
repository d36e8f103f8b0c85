-- Each listener's artists in time order, with the one before if it was at most 30 minutes earlier.
-- uses: dated_plays
SELECT *,
       CASE WHEN lag(ts) OVER w >= ts - INTERVAL 30 MINUTE THEN lag(artist) OVER w END AS previous
FROM (SELECT DISTINCT listener_id, ts, artist FROM dated_plays WHERE artist IS NOT NULL)
WINDOW w AS (PARTITION BY listener_id ORDER BY ts, artist)
