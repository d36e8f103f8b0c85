-- uses: csv_records
WITH named AS (
    SELECT file_id, listener_id,
           map_from_entries([
               {'key': name, 'value': nullif(fields[list_position(header, name)], '')}
               FOR name IN list_distinct(header)
           ]) AS v
    FROM csv_records
    WHERE fits
)
SELECT file_id, listener_id,
       CASE WHEN regexp_matches(v['ts'], '^\d{4}-\d\d-\d\d[T ]\d\d:.*(Z|[+-]\d\d(:?\d\d)?)$')
            THEN make_timestamp(epoch_us(try_cast(v['ts'] AS TIMESTAMPTZ))) END AS ts,
       v['platform'] AS platform,
       try_cast(regexp_extract(v['ms_played'], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS ms_played,
       v['conn_country'] AS conn_country,
       v['master_metadata_track_name'] AS master_metadata_track_name,
       v['master_metadata_album_artist_name'] AS master_metadata_album_artist_name,
       v['master_metadata_album_album_name'] AS master_metadata_album_album_name,
       v['track_uri'] AS track_uri,
       v['episode_name'] AS episode_name,
       v['episode_show_name'] AS episode_show_name,
       v['episode_uri'] AS episode_uri,
       v['audiobook_title'] AS audiobook_title,
       v['audiobook_uri'] AS audiobook_uri,
       v['audiobook_chapter_uri'] AS audiobook_chapter_uri,
       v['audiobook_chapter_title'] AS audiobook_chapter_title,
       v['reason_start'] AS reason_start,
       v['reason_end'] AS reason_end,
       MAP {'true': true, 'false': false}[lower(v['shuffle'])] AS shuffle,
       MAP {'true': true, 'false': false}[lower(v['skipped'])] AS skipped,
       MAP {'true': true, 'false': false}[lower(v['offline'])] AS offline,
       try_cast(regexp_extract(v['offline_timestamp'], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT)
           AS offline_timestamp,
       MAP {'true': true, 'false': false}[lower(v['incognito_mode'])] AS incognito_mode
FROM named
