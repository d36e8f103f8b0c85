-- uses: delivered_plays
SELECT DISTINCT * EXCLUDE (delivery_id, accepted, r) FROM delivered_plays
