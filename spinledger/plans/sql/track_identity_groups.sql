WITH RECURSIVE uris AS (
    SELECT track_uri, count(*) AS n FROM extended_plays WHERE track_uri IS NOT NULL GROUP BY ALL
), names AS (
    SELECT DISTINCT track_uri, master_metadata_album_artist_name AS artist,
           master_metadata_track_name AS track
    FROM extended_plays
    WHERE track_uri IS NOT NULL AND artist <> '' AND track <> ''
), links AS (
    SELECT DISTINCT a.track_uri AS one, b.track_uri AS other
    FROM names a JOIN names b USING (artist, track)
), reachable AS (
    SELECT track_uri, track_uri AS reached FROM uris
    UNION
    SELECT track_uri, other FROM reachable JOIN links ON one = reached
)
SELECT track_uri, canonical_uri, count(*) OVER w AS n_uris, (sum(n) OVER w)::BIGINT AS n_plays
FROM (SELECT track_uri, min(reached) AS canonical_uri FROM reachable GROUP BY ALL)
JOIN uris USING (track_uri)
WINDOW w AS (PARTITION BY canonical_uri)
