WITH spoken AS (
    SELECT *, 'podcast' AS media_kind, episode_show_name AS title, episode_uri AS piece
    FROM extended_plays WHERE episode_uri IS NOT NULL
    UNION ALL
    SELECT *, 'audiobook', audiobook_title, audiobook_chapter_uri
    FROM extended_plays WHERE episode_uri IS NULL AND audiobook_uri IS NOT NULL
)
SELECT listener_id, media_kind, title, count(*) AS n_plays, count(DISTINCT piece) AS n_pieces,
       count(DISTINCT piece) FILTER (WHERE reason_end = 'trackdone') AS n_finished,
       sum(ms_played) / 60000 AS min_played, min(ts) AS first_played, max(ts) AS last_played
FROM spoken
WHERE ms_played > 0
GROUP BY listener_id, media_kind, title
