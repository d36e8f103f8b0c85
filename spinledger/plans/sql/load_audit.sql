WITH plays AS (
    SELECT listener_id, ts, since
    FROM (SELECT * EXCLUDE (delivery_id, source_file),
                 first(delivery_id ORDER BY delivery_id NULLS FIRST) AS since
          FROM (SELECT * FROM extended_plays UNION ALL BY NAME SELECT * FROM play_batches)
          GROUP BY ALL)
), loads AS (
    SELECT l.listener_id, delivery_id, n_delivered,
           count(p.listener_id) AS n_before, max(ts) AS latest_before
    FROM (SELECT listener_id, delivery_id, count(*) AS n_delivered FROM play_batches GROUP BY ALL) l
    LEFT JOIN plays p ON p.listener_id = l.listener_id AND coalesce(since < delivery_id, true)
    GROUP BY l.listener_id, delivery_id, n_delivered
)
SELECT l.listener_id, l.delivery_id, received_at,
       CASE WHEN n_before = 0 THEN 'create new table' ELSE 'update existing table' END AS state,
       n_delivered, count(since) AS n_new, count(*) FILTER (WHERE ts < latest_before) AS n_late,
       n_before + count(since) AS n_row
FROM loads l
LEFT JOIN plays p ON p.listener_id = l.listener_id AND since = l.delivery_id
LEFT JOIN deliveries d ON d.delivery_id = l.delivery_id
GROUP BY l.listener_id, l.delivery_id, received_at, n_before, n_delivered
