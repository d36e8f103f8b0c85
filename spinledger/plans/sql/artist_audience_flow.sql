-- uses: churn_snapshot
SELECT artist_name AS artist, year_month,
       count(*) FILTER (WHERE status = 'FIRST STREAM') AS n_first,
       count(*) FILTER (WHERE status = 'ACTIVE') AS n_kept,
       count(*) FILTER (WHERE status = 'REACTIVATED') AS n_reactivated,
       count(*) FILTER (WHERE cnt_stream = 0 AND month_before > 0) AS n_lost,
       n_lost / nullif(n_kept + n_lost, 0) AS churn_rate
FROM (SELECT *, lag(cnt_stream) OVER (PARTITION BY listener_id, artist_name ORDER BY year_month)
                    AS month_before
      FROM churn_snapshot)
GROUP BY artist_name, year_month
