-- uses: reportable_positions
SELECT * EXCLUDE (nano), nano / 1e9 AS position FROM reportable_positions
