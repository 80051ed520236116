WITH RECURSIVE @state_scores@
SELECT CAST(row_number() OVER (ORDER BY score DESC, state) AS INTEGER) AS rank, state, score
FROM state_scores ORDER BY score DESC, state LIMIT 10
