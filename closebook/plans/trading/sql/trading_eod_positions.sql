-- uses: nano_positions
SELECT * EXCLUDE (nano), nano / 1e9 AS position FROM nano_positions
