-- Clean plays, once per saved artist and saved album of the same names.
-- uses: clean_plays, saved_entries
SELECT p.*, a.uri AS artist_uri, b.uri AS album_uri
FROM clean_plays p
LEFT JOIN (SELECT * FROM saved_entries WHERE section = 'artists') a
       ON a.listener_id = p.listener_id AND a.artist = p.master_metadata_album_artist_name
LEFT JOIN (SELECT * FROM saved_entries WHERE section = 'albums') b
       ON b.listener_id = p.listener_id AND b.artist = p.master_metadata_album_artist_name
      AND b.album = p.master_metadata_album_album_name
