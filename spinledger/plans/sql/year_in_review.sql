-- uses: dated_plays
WITH heard AS (
    SELECT listener_id, track, artist, ms_played,
           (ts + INTERVAL 7 HOUR)::DATE AS local_day, year(local_day) AS play_year,
           local_day - dense_rank() OVER (PARTITION BY listener_id ORDER BY local_day)::INT AS run
    FROM dated_plays
    WHERE ms_played > 0
), totals AS (
    SELECT listener_id, play_year, sum(n)::BIGINT AS n_plays, sum(ms) / 60000 AS min_played,
           sum(n_dates)::BIGINT AS n_days, max(n_dates) AS longest_day_streak
    FROM (SELECT listener_id, play_year, run, count(*) AS n, sum(ms_played) AS ms,
                 count(DISTINCT local_day) AS n_dates
          FROM heard GROUP BY ALL)
    GROUP BY ALL
), artists AS (
    SELECT listener_id, play_year, list(artist ORDER BY n DESC, artist) AS ranked
    FROM (SELECT listener_id, play_year, artist, count(*) AS n
          FROM heard WHERE artist IS NOT NULL GROUP BY ALL)
    GROUP BY listener_id, play_year
), favorite AS (
    SELECT listener_id, play_year, track, artist
    FROM heard
    WHERE track IS NOT NULL AND artist IS NOT NULL
    GROUP BY listener_id, play_year, track, artist
    QUALIFY row_number() OVER (PARTITION BY listener_id, play_year
                               ORDER BY count(*) DESC, track, artist) = 1
)
SELECT totals.*, coalesce(len(ranked), 0) AS n_artists, coalesce(ranked[1:5], []) AS top_artists,
       track AS top_track, artist AS top_track_artist
FROM totals
LEFT JOIN artists USING (listener_id, play_year)
LEFT JOIN favorite USING (listener_id, play_year)
