-- uses: library_rows
SELECT listener_id, delivery_id, artist, album, track, uri, section
FROM library_rows
WHERE delivery_id IS NOT NULL
