-- uses: checked_files, delivered_plays, library_rows
WITH targets (table_name, kind, section, n_col) AS (
    VALUES ('extended_stream_table', 'extended', 'plays', 22),
           ('tracks_table', 'library', 'tracks', 4),
           ('albums_table', 'library', 'albums', 3),
           ('artist_table', 'library', 'artists', 2)
), plays AS (
    SELECT * EXCLUDE (accepted, r) FROM delivered_plays WHERE accepted
    UNION ALL BY NAME
    SELECT * FROM extended_plays
), arrivals AS (
    SELECT listener_id, 'plays' AS section, since
    FROM (SELECT * EXCLUDE (delivery_id),
                 first(delivery_id ORDER BY delivery_id NULLS FIRST) AS since
          FROM plays GROUP BY ALL)
    UNION ALL
    SELECT listener_id, section, first(delivery_id ORDER BY delivery_id NULLS FIRST)
    FROM library_rows GROUP BY listener_id, section, artist, album, track, uri
), loads AS (
    SELECT listener_id, delivery_id, table_name, section, n_col,
           CASE WHEN NOT bool_or(f.kind = t.kind) THEN 'nonexistent source table'
                WHEN bool_or(f.kind = t.kind AND document IS NULL) THEN 'malformed source'
           END AS failure
    FROM checked_files f, targets t
    GROUP BY listener_id, delivery_id, table_name, section, n_col
), sized AS (
    SELECT l.*,
           count(a.section) FILTER (WHERE since IS NULL OR since < delivery_id) AS n_before,
           count(a.section) FILTER (WHERE since IS NULL OR since <= delivery_id) AS n_after
    FROM loads l LEFT JOIN arrivals a ON a.listener_id = l.listener_id AND a.section = l.section
    GROUP BY ALL
)
SELECT listener_id, delivery_id, table_name,
       CASE WHEN failure IS NULL THEN 'success' ELSE 'failed' END AS status,
       coalesce(failure, CASE WHEN n_before > 0 THEN 'update existing table'
                              ELSE 'create new table' END) AS state,
       CASE WHEN failure IS NULL THEN n_after END AS n_row,
       CASE WHEN failure IS NULL THEN n_col::BIGINT END AS n_col
FROM sized
