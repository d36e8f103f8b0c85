-- uses: artist_months
WITH charted AS (
    SELECT listener_id, month, artist, count(*) OVER (PARTITION BY artist) AS appearances
    FROM artist_months
    WHERE place <= 10
)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS n_charts,
       count(DISTINCT listener_id) AS n_listeners,
       count(*) * (SELECT count(DISTINCT (listener_id, month)) FROM charted)
           / (a.appearances * b.appearances) AS lift
FROM charted a JOIN charted b USING (listener_id, month)
WHERE a.artist < b.artist
GROUP BY a.artist, b.artist, a.appearances, b.appearances
HAVING n_listeners >= 2
