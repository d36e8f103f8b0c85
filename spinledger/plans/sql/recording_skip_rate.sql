-- uses: track_identity_groups
SELECT canonical_uri, count(DISTINCT track_uri) AS n_uris,
       count(*) FILTER (WHERE skipped) AS count_skipped,
       count(*) FILTER (WHERE NOT skipped) AS count_unskipped,
       count(*) AS count_total,
       avg((skipped IS TRUE)::INT) AS skip_rate
FROM extended_plays JOIN track_identity_groups USING (track_uri)
GROUP BY canonical_uri
