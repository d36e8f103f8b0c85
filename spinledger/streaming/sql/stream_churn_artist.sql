-- uses: churn_artist
SELECT listener_id, artist_name, min(year_month) AS first_month, max(year_month) AS last_month,
       count(*) AS n_months, count(*) FILTER (WHERE final_status = 'CHURN') AS n_comebacks,
       arg_max(final_status, year_month) AS final_status
FROM churn_artist
WHERE period = 'Monthly'
GROUP BY listener_id, artist_name
