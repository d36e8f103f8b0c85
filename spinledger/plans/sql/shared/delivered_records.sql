-- The records of well-formed history files. A delivery is accepted if all its files of the kind are.
-- uses: checked_files
SELECT * EXCLUDE (document), unnest(json_extract(document, '$[*]')) AS r
FROM (
    SELECT *,
           bool_and(document IS NOT NULL)
               OVER (PARTITION BY listener_id, delivery_id, kind) AS accepted
    FROM checked_files
    WHERE kind IN ('extended', 'basic')
)
