-- uses: churn_snapshot
SELECT cohort_month, months_since, count(*) AS cohort_size,
       count(*) FILTER (WHERE cnt_stream > 0) AS n_retained, n_retained / cohort_size AS retention
FROM (
    SELECT cnt_stream, min(year_month) OVER w AS cohort_month,
           row_number() OVER w - 1 AS months_since
    FROM churn_snapshot
    WINDOW w AS (PARTITION BY listener_id, artist_name ORDER BY year_month)
)
GROUP BY cohort_month, months_since
