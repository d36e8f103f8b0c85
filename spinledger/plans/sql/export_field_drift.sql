-- uses: delivered_records, play_fields
WITH records AS (
    SELECT file_id, r FROM delivered_records WHERE kind = 'extended'
), members AS (
    SELECT file_id, m.key AS field_name,
           CASE json_type(m.value)
               WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
           END AS kind
    FROM (SELECT file_id, unnest(map_entries(r::MAP(VARCHAR, JSON))) AS m FROM records)
)
SELECT coalesce(field_name, column_name) AS field_name, column_name IS NOT NULL AS declared,
       count(file_id) AS n_present, count(file_id) - count(kind) AS n_null,
       (SELECT count(*) FROM records) - count(file_id) AS n_missing,
       count(DISTINCT file_id) AS n_files,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types
FROM members FULL JOIN play_fields ON field_name = column_name
GROUP BY 1, 2
