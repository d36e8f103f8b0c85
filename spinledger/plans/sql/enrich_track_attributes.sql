SELECT p.*, a.* EXCLUDE (track_uri), a.track_uri IS NOT NULL AS has_attributes
FROM extended_plays p LEFT JOIN track_attributes a ON a.track_uri = p.track_uri
