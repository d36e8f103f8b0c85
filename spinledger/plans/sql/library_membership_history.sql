WITH sections AS (
    SELECT listener_id, delivery_id, exported_at, 'track' AS item_kind,
           [e.uri FOR e IN tracks] AS uris
    FROM library_documents
    UNION ALL
    SELECT listener_id, delivery_id, exported_at, 'album', [e.uri FOR e IN albums]
    FROM library_documents
    UNION ALL
    SELECT listener_id, delivery_id, exported_at, 'artist', [e.uri FOR e IN artists]
    FROM library_documents
), snapshots AS (
    SELECT *, row_number() OVER w AS n, lead(exported_at) OVER w AS next_export
    FROM sections
    WHERE uris IS NOT NULL
    WINDOW w AS (PARTITION BY listener_id, item_kind ORDER BY exported_at, delivery_id)
), items AS (
    SELECT *, n - row_number() OVER (PARTITION BY listener_id, item_kind, uri ORDER BY n) AS spell
    FROM (SELECT * EXCLUDE (uris), unnest(list_distinct(uris)) AS uri FROM snapshots)
    WHERE uri IS NOT NULL
)
SELECT listener_id, item_kind, uri,
       row_number() OVER (PARTITION BY listener_id, item_kind, uri ORDER BY spell) AS spell_no,
       min(exported_at) AS saved_from, last(next_export ORDER BY n) AS saved_until,
       count(*) AS n_snapshots
FROM items
GROUP BY listener_id, item_kind, uri, spell
