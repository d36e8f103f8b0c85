-- Every dated play once per grain, with its period's label and consecutive number.
-- uses: dated_plays
SELECT listener_id, track, artist, 'Monthly' AS period,
       strftime(ts, '%Y-%m') AS label, date_diff('month', DATE '2000-01-01', month) AS n
FROM dated_plays
UNION ALL
SELECT listener_id, track, artist, 'Daily',
       strftime(ts, '%Y-%m-%d'), date_diff('day', DATE '2000-01-01', day)
FROM dated_plays
