-- uses: local_plays
WITH heard AS (
    SELECT listener_id, offset_minutes, ms_played, local_ts, local_ts::DATE AS day,
           master_metadata_track_name AS track, master_metadata_album_artist_name AS artist,
           day - dense_rank() OVER (PARTITION BY listener_id ORDER BY day)::INT AS run,
           year(day) = max(year(day)) OVER (PARTITION BY listener_id) AS is_latest
    FROM local_plays
    WHERE ts IS NOT NULL AND ms_played > 0
), calendar AS (
    SELECT listener_id, offset_minutes, min(began) AS first_date, max(ended) AS last_date,
           sum(ended - began + 1)::BIGINT AS n_days, sum(n)::BIGINT AS n_plays,
           max(ended - began + 1) AS longest_day_streak
    FROM (SELECT listener_id, offset_minutes, run, min(day) AS began, max(day) AS ended,
                 count(*) AS n
          FROM heard GROUP BY ALL)
    GROUP BY ALL
), peaks AS (
    SELECT listener_id, isodow(local_ts) AS peak_weekday, hour(local_ts) AS peak_hour
    FROM heard
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY listener_id
                               ORDER BY sum(ms_played) DESC, peak_weekday, peak_hour) = 1
), artists AS (
    SELECT listener_id, list(artist ORDER BY n DESC, artist) AS ranked
    FROM (SELECT listener_id, artist, count(*) AS n
          FROM heard WHERE is_latest AND artist IS NOT NULL GROUP BY ALL)
    GROUP BY listener_id
), favorite AS (
    SELECT listener_id, track, artist
    FROM heard
    WHERE is_latest AND track IS NOT NULL AND artist IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track, artist) = 1
)
SELECT calendar.*, peak_weekday, peak_hour, coalesce(ranked[1:5], []) AS top_artists,
       track AS top_track, artist AS top_track_artist
FROM calendar
JOIN peaks USING (listener_id)
LEFT JOIN artists USING (listener_id)
LEFT JOIN favorite USING (listener_id)
