-- uses: clean_extended_plays, skip_rate, churn_artist, churn_tracks
-- uses: streaks_artist, streaks_track, streaks_tracks_agg, streaks_artist_agg
SELECT 'clean_extended_plays' AS table_name, count(*) AS n_row, 30::BIGINT AS n_col,
       count(DISTINCT listener_id) AS n_listeners
FROM clean_extended_plays
UNION ALL
SELECT 'skip_rate', count(*), 8, count(DISTINCT listener_id) FROM skip_rate
UNION ALL
SELECT 'churn_artist', count(*), 5, count(DISTINCT listener_id) FROM churn_artist
UNION ALL
SELECT 'churn_tracks', count(*), 6, count(DISTINCT listener_id) FROM churn_tracks
UNION ALL
SELECT 'streaks_artist', count(*), 4, count(DISTINCT listener_id) FROM streaks_artist
UNION ALL
SELECT 'streaks_track', count(*), 5, count(DISTINCT listener_id) FROM streaks_track
UNION ALL
SELECT 'streaks_tracks_agg', count(*), 9, count(DISTINCT listener_id) FROM streaks_tracks_agg
UNION ALL
SELECT 'streaks_artist_agg', count(*), 9, count(DISTINCT listener_id) FROM streaks_artist_agg
