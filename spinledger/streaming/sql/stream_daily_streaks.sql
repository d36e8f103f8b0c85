-- uses: dated_plays
WITH runs AS (
    SELECT listener_id, min(day) AS first_day, max(day) AS final_day, count(*) AS n
    FROM (SELECT *, day - row_number() OVER (PARTITION BY listener_id ORDER BY day)::INT AS run
          FROM (SELECT DISTINCT listener_id, day FROM dated_plays))
    GROUP BY listener_id, run
)
SELECT listener_id, sum(n)::BIGINT AS n_days, count(*) AS n_runs, max(n) AS longest_run,
       first(first_day ORDER BY n DESC, first_day) AS longest_run_start,
       max(final_day) AS last_day, arg_max(n, final_day) AS latest_run
FROM runs
GROUP BY listener_id
