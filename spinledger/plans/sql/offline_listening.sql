-- uses: dated_plays
WITH lags AS (
    SELECT platform, month, offline,
           epoch_us(ts) - offline_timestamp::HUGEINT
               * CASE WHEN offline_timestamp >= 100000000000 THEN 1000 ELSE 1000000 END AS micros,
           CASE WHEN offline AND offline_timestamp > 0 AND micros >= 0
                THEN (micros // 1000000)::BIGINT END AS lag_s
    FROM dated_plays
), sorted AS (
    SELECT platform, strftime(month, '%Y-%m') AS year_month, count(*) AS n_plays,
           count(*) FILTER (WHERE offline) AS n_offline, count(lag_s) AS n_timed,
           list(lag_s ORDER BY lag_s) FILTER (WHERE lag_s IS NOT NULL) AS ordered
    FROM lags
    GROUP BY platform, month
)
SELECT * EXCLUDE (ordered), ordered[(n_timed * 50 + 99) // 100] AS median_lag_s,
       ordered[(n_timed * 95 + 99) // 100] AS p95_lag_s
FROM sorted
