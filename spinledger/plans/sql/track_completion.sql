SELECT track_uri, duration_ms, count(*) AS n_plays,
       count(*) FILTER (WHERE ms_played >= duration_ms / 4) AS n_past_quarter,
       count(*) FILTER (WHERE ms_played >= duration_ms / 2) AS n_past_half,
       count(*) FILTER (WHERE ms_played >= duration_ms) AS n_to_end,
       avg(least(ms_played / duration_ms, 1)) AS heard_share,
       avg(least(ms_played / duration_ms, 1)) FILTER (WHERE skipped) AS skip_point
FROM extended_plays JOIN track_attributes USING (track_uri)
WHERE ms_played > 0 AND duration_ms > 0
GROUP BY track_uri, duration_ms
