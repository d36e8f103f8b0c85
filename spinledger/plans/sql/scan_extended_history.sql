-- uses: delivered_plays
SELECT listener_id, delivery_id, * EXCLUDE (listener_id, delivery_id, accepted, r)
FROM delivered_plays
