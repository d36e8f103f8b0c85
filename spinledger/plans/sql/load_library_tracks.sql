-- uses: library_rows
SELECT DISTINCT listener_id, artist, album, track, uri FROM library_rows WHERE section = 'tracks'
