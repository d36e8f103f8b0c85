WITH plays AS (
    SELECT listener_id, row_number() OVER () AS play_no,
           epoch(date_trunc('second', ts))::BIGINT AS ended, ended - ms_played // 1000 AS began
    FROM (SELECT DISTINCT listener_id, ts, ms_played, track_uri, episode_uri, audiobook_chapter_uri
          FROM extended_plays WHERE ts IS NOT NULL AND ms_played >= 1000)
), overlapping AS (
    SELECT listener_id, ended - began AS n_seconds,
           began < max(ended) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               OR lead(began) OVER w < ended AS overlaps_another
    FROM plays
    WINDOW w AS (PARTITION BY listener_id ORDER BY began, play_no)
), stretches AS (
    SELECT listener_id, lead(moment) OVER w - moment AS n_seconds, sum(sum(step)) OVER w AS playing
    FROM (SELECT listener_id, unnest([began, ended]) AS moment, unnest([1, -1]) AS step FROM plays)
    GROUP BY listener_id, moment
    WINDOW w AS (PARTITION BY listener_id ORDER BY moment)
)
SELECT *
FROM (SELECT listener_id, count(*) AS n_plays, count(*) FILTER (overlaps_another) AS n_overlapping,
             sum(n_seconds)::BIGINT AS sec_played
      FROM overlapping GROUP BY listener_id)
JOIN (SELECT listener_id, sum(n_seconds * (playing >= 1)::INT)::BIGINT AS sec_listening,
             sum(n_seconds * (playing >= 2)::INT)::BIGINT AS sec_overlap,
             max(playing)::BIGINT AS peak_concurrent
      FROM stretches GROUP BY listener_id) USING (listener_id)
