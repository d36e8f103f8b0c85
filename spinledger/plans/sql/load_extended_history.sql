-- uses: delivered_plays
SELECT * FROM extended_plays
UNION
SELECT * EXCLUDE (delivery_id, accepted, r) FROM delivered_plays WHERE accepted
