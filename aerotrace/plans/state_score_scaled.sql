WITH RECURSIVE @state_scores@,
b AS (SELECT min(score) AS lo, max(score) AS hi FROM state_scores)
SELECT state, score, CASE WHEN hi > lo THEN (score - lo) / (hi - lo) END AS scaled
FROM state_scores, b
