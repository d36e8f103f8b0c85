-- uses: delivered_plays, play_fields
SELECT DISTINCT * EXCLUDE (delivery_id, accepted, r, declared, members),
       list_sort([
           m.key || '=' || m.value FOR m IN members
           IF m.value IS NOT NULL AND NOT list_contains(declared, m.key)
       ]) AS extra_fields
FROM (
    SELECT *, map_entries(r::MAP(VARCHAR, VARCHAR)) AS members,
           (SELECT list(column_name) FROM play_fields) AS declared
    FROM delivered_plays
    WHERE accepted
)
