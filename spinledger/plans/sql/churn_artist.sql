-- uses: play_periods
SELECT listener_id, period, label AS year_month, artist AS artist_name,
       CASE WHEN n = list_min(active) THEN 'FIRST STREAM'
            WHEN NOT list_contains(active, n - 1) THEN 'CHURN'
            WHEN NOT list_contains(active, n - 2) AND n - 1 > list_min(active) THEN 'REACTIVATED'
            ELSE 'ACTIVE' END AS final_status
FROM (
    SELECT *, list(n) OVER (PARTITION BY listener_id, artist, period) AS active
    FROM (SELECT DISTINCT * EXCLUDE (track) FROM play_periods WHERE artist IS NOT NULL)
)
