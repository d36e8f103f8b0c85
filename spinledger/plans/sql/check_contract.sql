-- uses: csv_records, play_fields
WITH files AS (
    SELECT file_id, coalesce(any_value(header), []) AS header,
           count(*) FILTER (WHERE fits) AS n_rows
    FROM play_csv_files LEFT JOIN csv_records USING (file_id)
    GROUP BY file_id
), cells AS (
    SELECT file_id, column_name, column_type, fields[list_position(header, column_name)] AS cell
    FROM csv_records JOIN play_fields ON list_contains(header, column_name)
    WHERE fits
)
SELECT file_id, column_name, 'undeclared' AS problem, n_rows
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM files)
WHERE column_name NOT IN (SELECT column_name FROM play_fields)
UNION ALL
SELECT file_id, column_name, 'missing', n_rows
FROM files JOIN play_fields ON NOT list_contains(header, column_name)
UNION ALL
SELECT file_id, column_name, 'wrong type', count(*)
FROM cells
WHERE cell <> '' AND NOT CASE column_type
    WHEN 'VARCHAR' THEN true
    WHEN 'BOOLEAN' THEN lower(cell) IN ('true', 'false')
    WHEN 'BIGINT' THEN try_cast(regexp_extract(cell, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) IS NOT NULL
    ELSE regexp_matches(cell, '^\d{4}-\d\d-\d\d[T ]\d\d:.*(Z|[+-]\d\d(:?\d\d)?)$')
         AND try_cast(cell AS TIMESTAMPTZ) IS NOT NULL END
GROUP BY file_id, column_name
