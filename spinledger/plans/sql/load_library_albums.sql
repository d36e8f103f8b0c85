-- uses: library_rows
SELECT DISTINCT listener_id, artist, album, uri FROM library_rows WHERE section = 'albums'
