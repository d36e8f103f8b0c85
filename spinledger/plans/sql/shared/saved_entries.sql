-- The distinct entries of all library documents. An artist's name is in the column artist.
SELECT listener_id, 'tracks' AS section, e.artist, e.album, e.track, e.uri
FROM (SELECT listener_id, unnest(tracks) AS e FROM library_documents) WHERE e IS NOT NULL
UNION
SELECT listener_id, 'albums', e.artist, e.album, NULL, e.uri
FROM (SELECT listener_id, unnest(albums) AS e FROM library_documents) WHERE e IS NOT NULL
UNION
SELECT listener_id, 'artists', e.name, NULL, NULL, e.uri
FROM (SELECT listener_id, unnest(artists) AS e FROM library_documents) WHERE e IS NOT NULL
