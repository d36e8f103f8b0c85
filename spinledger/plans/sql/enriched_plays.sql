-- uses: plays_with_uris
SELECT * EXCLUDE (origin) FROM plays_with_uris WHERE origin = 'stored'
