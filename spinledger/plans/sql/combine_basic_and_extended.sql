WITH basic AS (
    SELECT listener_id,
           CASE WHEN length(endtime) = 16 THEN try_strptime(endtime, '%Y-%m-%d %H:%M') END
               AS end_minute,
           artistname AS artist_name, trackname AS track_name, msplayed AS ms_played
    FROM basic_plays
), extended AS (
    SELECT listener_id, date_trunc('minute', ts), master_metadata_album_artist_name,
           master_metadata_track_name, ms_played
    FROM extended_plays
)
SELECT * FROM (
    SELECT *, 'both' AS found_in FROM (FROM basic INTERSECT FROM extended)
    UNION ALL
    SELECT *, 'basic' FROM (FROM basic EXCEPT FROM extended)
    UNION ALL
    SELECT *, 'extended' FROM (FROM extended EXCEPT FROM basic)
)
WHERE end_minute IS NOT NULL AND track_name IS NOT NULL
