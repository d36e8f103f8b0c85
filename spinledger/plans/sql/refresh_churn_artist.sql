WITH plays AS (
    SELECT unnest(['old', 'new']) AS version, listener_id, ts,
           master_metadata_album_artist_name AS artist_name
    FROM extended_plays
    UNION ALL
    SELECT 'new', listener_id, ts, master_metadata_album_artist_name FROM play_batches
), periods AS (
    SELECT version, listener_id, artist_name, 'Monthly' AS period,
           strftime(ts, '%Y-%m') AS year_month, date_diff('month', DATE '2000-01-01', ts::DATE) AS n
    FROM plays
    UNION
    SELECT version, listener_id, artist_name, 'Daily',
           strftime(ts, '%Y-%m-%d'), date_diff('day', DATE '2000-01-01', ts::DATE)
    FROM plays
), with_history AS (
    SELECT *, list(n) OVER (PARTITION BY version, listener_id, artist_name, period) AS active
    FROM periods
    WHERE n IS NOT NULL AND artist_name IS NOT NULL
), statuses AS (
    SELECT *, CASE WHEN n = list_min(active) THEN 'FIRST STREAM'
                   WHEN NOT list_contains(active, n - 1) THEN 'CHURN'
                   WHEN NOT list_contains(active, n - 2) AND n - 1 > list_min(active)
                        THEN 'REACTIVATED'
                   ELSE 'ACTIVE' END AS status
    FROM with_history
)
SELECT listener_id, period, year_month, artist_name,
       max(status) FILTER (WHERE version = 'old') AS old_status,
       max(status) FILTER (WHERE version = 'new') AS new_status
FROM statuses
GROUP BY listener_id, period, year_month, artist_name
HAVING old_status IS DISTINCT FROM new_status
