SELECT platform, shuffle, reason_start,
       count(*) FILTER (WHERE skipped) AS count_skipped,
       count(*) FILTER (WHERE NOT skipped) AS count_unskipped,
       count(*) AS count_total,
       avg((skipped IS TRUE)::INT) AS skip_rate,
       avg(own_rate) AS expected_rate
FROM (SELECT *, avg((skipped IS TRUE)::INT) OVER (PARTITION BY listener_id) AS own_rate
      FROM extended_plays WHERE master_metadata_album_artist_name IS NOT NULL)
GROUP BY platform, shuffle, reason_start
