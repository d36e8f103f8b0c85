SELECT year_month, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(cell, ' *')) AS n_blank,
       count(DISTINCT cell) AS n_distinct
FROM (SELECT strftime(ts, '%Y-%m') AS year_month, COLUMNS(* EXCLUDE (listener_id))::VARCHAR
      FROM extended_plays)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (year_month))))
GROUP BY year_month, column_name
