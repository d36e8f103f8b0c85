-- uses: artist_steps
WITH RECURSIVE discoveries AS (
    SELECT listener_id, artist, ts AS first_played, previous AS parent_artist
    FROM artist_steps
    QUALIFY row_number() OVER (PARTITION BY listener_id, artist ORDER BY ts) = 1
), chains AS (
    SELECT *, artist AS root_artist, 0::BIGINT AS depth FROM discoveries WHERE parent_artist IS NULL
    UNION ALL
    SELECT d.*, c.root_artist, c.depth + 1
    FROM discoveries d JOIN chains c ON c.listener_id = d.listener_id AND c.artist = d.parent_artist
)
SELECT * FROM chains
