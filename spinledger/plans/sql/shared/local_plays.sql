-- The raw plays with their listener's own offset and their local time.
WITH settings AS (
    SELECT listener_id,
           try_cast(regexp_extract(utc_timezone, '^([+-]\d+(\.\d+)?) hours$', 1) AS DECIMAL(30, 24))
               AS n_hours
    FROM listener_settings
)
SELECT extended_plays.*,
       CASE WHEN abs(n_hours) <= 14 THEN round(n_hours * 60)::BIGINT ELSE 420 END AS offset_minutes,
       ts + to_minutes(offset_minutes) AS local_ts
FROM extended_plays LEFT JOIN settings USING (listener_id)
