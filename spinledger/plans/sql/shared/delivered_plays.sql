-- The records of extended history files, typed.
-- uses: delivered_records
SELECT delivery_id, accepted, r, listener_id,
       CASE WHEN regexp_matches(r->>'ts', '^\d{4}-\d\d-\d\d[T ]\d\d:.*(Z|[+-]\d\d(:?\d\d)?)$')
            THEN make_timestamp(epoch_us(try_cast(r->>'ts' AS TIMESTAMPTZ))) END AS ts,
       r->>'platform' AS platform,
       try_cast(regexp_extract(r->>'ms_played', '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS ms_played,
       r->>'conn_country' AS conn_country,
       r->>'master_metadata_track_name' AS master_metadata_track_name,
       r->>'master_metadata_album_artist_name' AS master_metadata_album_artist_name,
       r->>'master_metadata_album_album_name' AS master_metadata_album_album_name,
       r->>'track_uri' AS track_uri,
       r->>'episode_name' AS episode_name,
       r->>'episode_show_name' AS episode_show_name,
       r->>'episode_uri' AS episode_uri,
       r->>'audiobook_title' AS audiobook_title,
       r->>'audiobook_uri' AS audiobook_uri,
       r->>'audiobook_chapter_uri' AS audiobook_chapter_uri,
       r->>'audiobook_chapter_title' AS audiobook_chapter_title,
       r->>'reason_start' AS reason_start,
       r->>'reason_end' AS reason_end,
       MAP {'true': true, 'false': false}[lower(r->>'shuffle')] AS shuffle,
       MAP {'true': true, 'false': false}[lower(r->>'skipped')] AS skipped,
       MAP {'true': true, 'false': false}[lower(r->>'offline')] AS offline,
       try_cast(regexp_extract(r->>'offline_timestamp', '^([+-]?\d+)(\.0)?$', 1) AS BIGINT)
           AS offline_timestamp,
       MAP {'true': true, 'false': false}[lower(r->>'incognito_mode')] AS incognito_mode
FROM delivered_records
WHERE kind = 'extended'
