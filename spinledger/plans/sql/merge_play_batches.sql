SELECT * EXCLUDE (delivery_id, source_file),
       first(delivery_id ORDER BY delivery_id NULLS FIRST) AS first_delivery_id
FROM (SELECT * FROM extended_plays UNION ALL BY NAME SELECT * FROM play_batches)
GROUP BY ALL
