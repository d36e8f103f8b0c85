-- uses: delivered_records
SELECT delivery_id, listener_id, r->>'endTime' AS endtime, r->>'artistName' AS artistname,
       r->>'trackName' AS trackname,
       try_cast(regexp_extract(r->>'msPlayed', '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS msplayed
FROM delivered_records
WHERE kind = 'basic'
