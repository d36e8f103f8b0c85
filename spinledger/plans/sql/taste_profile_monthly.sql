-- uses: dated_plays
WITH heard AS (
    SELECT listener_id, month, ms_played AS ms, a.*
    FROM dated_plays p LEFT JOIN track_attributes a ON a.track_uri = p.track_uri
    WHERE p.track_uri IS NOT NULL AND ms_played > 0
), genres AS (
    SELECT listener_id, month, genre AS top_genre
    FROM heard
    WHERE genre IS NOT NULL
    GROUP BY listener_id, month, genre
    QUALIFY row_number() OVER (PARTITION BY listener_id, month ORDER BY sum(ms) DESC, genre) = 1
)
SELECT listener_id, strftime(month, '%Y-%m') AS year_month, sum(ms)::BIGINT AS ms_played,
       coalesce(sum(ms) FILTER (WHERE track_uri IS NOT NULL), 0) / sum(ms) AS covered_share,
       weighted_avg(CASE WHEN energy BETWEEN 0 AND 1 THEN energy END, ms) AS energy,
       weighted_avg(CASE WHEN danceability BETWEEN 0 AND 1 THEN danceability END, ms)
           AS danceability,
       weighted_avg(CASE WHEN valence BETWEEN 0 AND 1 THEN valence END, ms) AS valence,
       weighted_avg(CASE WHEN acousticness BETWEEN 0 AND 1 THEN acousticness END, ms)
           AS acousticness,
       top_genre
FROM heard LEFT JOIN genres USING (listener_id, month)
GROUP BY listener_id, month, top_genre
