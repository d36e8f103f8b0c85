-- uses: local_plays, saved_entries, churn_snapshot, transformation_history
WITH plays AS (
    SELECT *, offline_timestamp::HUGEINT + 60 * offset_minutes AS offline_second,
           CASE WHEN offline_second BETWEEN -62135596800 AND 253402300799 THEN 'HH:mm' END
               AS offline_time
    FROM local_plays
    WHERE ms_played <> 0
), records AS (
    -- Each record's text fields, and for each of its other fields whether it is null.
    SELECT 'master_table' AS table_name, p.listener_id,
           [strftime(local_ts, '%H:%M'), platform, conn_country, master_metadata_track_name,
            master_metadata_album_artist_name, master_metadata_album_album_name, track_uri,
            episode_name, episode_show_name, episode_uri, audiobook_title, audiobook_uri,
            audiobook_chapter_uri, audiobook_chapter_title, reason_start, reason_end, offline_time,
            a.uri, b.uri] AS texts,
           [false, ts IS NULL, ts IS NULL, ts IS NULL, false, false, false, shuffle IS NULL,
            skipped IS NULL, offline IS NULL, offline_time IS NULL, offline_time IS NULL,
            incognito_mode IS NULL] AS gaps,
           strftime(local_ts, '%Y-%m-%d %H:%M') AS local_time
    FROM plays p
    LEFT JOIN (SELECT * FROM saved_entries WHERE section = 'artists') a
           ON a.listener_id = p.listener_id AND a.artist = p.master_metadata_album_artist_name
    LEFT JOIN (SELECT * FROM saved_entries WHERE section = 'albums') b
           ON b.listener_id = p.listener_id AND b.artist = p.master_metadata_album_artist_name
          AND b.album = p.master_metadata_album_album_name
    UNION ALL
    SELECT if(section = 'artists', 'artist', section) || '_table', listener_id,
           CASE section WHEN 'tracks' THEN [artist, album, track, uri]
                        WHEN 'albums' THEN [artist, album, uri] ELSE [artist, uri] END,
           [false], NULL
    FROM saved_entries
    UNION ALL
    SELECT 'churn_monthly_snapshot', listener_id, [year_month, artist_name, status],
           [false, false], NULL
    FROM churn_snapshot
    UNION ALL
    SELECT 'transformation_history', listener_id, [event, table_name, status, state, message],
           [false, false, false, job_run_date IS NULL, update_timestamp IS NULL, n_row IS NULL,
            n_col IS NULL], NULL
    FROM transformation_history
)
SELECT table_name, listener_id, count(*) AS n_row, max(len(texts) + len(gaps)) AS n_col,
       sum(len([t FOR t IN texts IF coalesce(t, '') = '']) + len([g FOR g IN gaps IF g]))::BIGINT
           AS n_empty,
       sum(list_sum([coalesce(length(t), 0) FOR t IN texts]))::BIGINT AS n_chars,
       max(local_time) AS last_local_time
FROM records
GROUP BY table_name, listener_id
