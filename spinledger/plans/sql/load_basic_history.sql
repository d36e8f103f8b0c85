-- uses: checked_files, delivered_records
WITH usable AS (
    SELECT listener_id, delivery_id FROM basic_plays
    UNION
    SELECT listener_id, delivery_id FROM checked_files WHERE kind = 'basic'
    GROUP BY ALL HAVING bool_and(document IS NOT NULL)
), plays AS (
    SELECT listener_id, delivery_id, endtime, artistname, trackname, msplayed FROM basic_plays
    UNION ALL
    SELECT listener_id, delivery_id, r->>'endTime', r->>'artistName', r->>'trackName',
           try_cast(regexp_extract(r->>'msPlayed', '^([+-]?\d+)(\.0)?$', 1) AS BIGINT)
    FROM delivered_records WHERE kind = 'basic' AND accepted
), newest AS (
    SELECT *,
           CASE WHEN length(endtime) = 16 THEN try_strptime(endtime, '%Y-%m-%d %H:%M') END AS end_ts
    FROM plays p
    WHERE delivery_id = (SELECT max(delivery_id) FROM usable WHERE listener_id = p.listener_id)
)
SELECT listener_id, end_ts, (end_ts + INTERVAL 7 HOUR)::DATE AS end_date,
       strftime(end_ts + INTERVAL 7 HOUR, '%H:%M') AS end_time_hm,
       hour(end_ts + INTERVAL 7 HOUR) AS end_time_h,
       artistname AS artist_name, trackname AS track_name,
       msplayed AS ms_played, msplayed / 1000 AS sec_played, msplayed / 60000 AS min_played
FROM newest
WHERE msplayed <> 0
