-- Library entries that are stored (null delivery_id) or delivered in a well-formed file.
-- uses: saved_entries, checked_files
SELECT NULL::BIGINT AS delivery_id, * FROM saved_entries
UNION
SELECT delivery_id, listener_id, section,
       CASE WHEN section = 'artists' THEN e->>'name' ELSE e->>'artist' END,
       CASE WHEN section <> 'artists' THEN e->>'album' END,
       CASE WHEN section = 'tracks' THEN e->>'track' END,
       e->>'uri'
FROM (
    SELECT delivery_id, listener_id, section,
           unnest(json_extract(json_extract(document, '$.' || section), '$[*]')) AS e
    FROM (SELECT *, unnest(['tracks', 'albums', 'artists']) AS section
          FROM checked_files WHERE kind = 'library')
)
WHERE json_type(e) <> 'NULL'
