-- Every non-blank CSV record as a list of fields, beside its file's header.
WITH tokens AS (
    SELECT file_id, listener_id, unnest(found) AS token, generate_subscripts(found, 1) AS n
    FROM (SELECT *, regexp_extract_all(content || chr(10),
                                       '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS found
          FROM play_csv_files)
), cells AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
           count(*) FILTER (WHERE NOT ends_with(token, ',')) OVER (
               PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM tokens
), records AS (
    SELECT file_id, listener_id, line,
           list(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                ORDER BY n) AS fields
    FROM cells
    GROUP BY file_id, listener_id, line
    HAVING count(*) > 1 OR max(cell) <> ''
)
SELECT *, first(fields) OVER w AS header,
       row_number() OVER w > 1 AND len(fields) = len(first(fields) OVER w) AS fits
FROM records
WINDOW w AS (PARTITION BY file_id ORDER BY line)
