-- uses: clean_plays
SELECT * EXCLUDE (origin) FROM clean_plays WHERE origin = 'stored'
