WITH RECURSIVE @state_scores@
SELECT CAST(row_number() OVER (ORDER BY score, state) AS INTEGER) AS rank, state, score
FROM state_scores ORDER BY score, state LIMIT 10
