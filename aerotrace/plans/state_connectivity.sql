WITH RECURSIVE @state_scores@,
breaks AS (
    SELECT list_distinct(list_transform(
        quantile_cont(score, [1/6, 2/6, 3/6, 4/6, 5/6, 1.0]), lambda b: round(b, 9))) AS b
    FROM state_scores
)
SELECT state, airport, score, reachable,
    CAST(len(list_filter(breaks.b, lambda x: x < round(score, 9))) AS INTEGER) AS quantile_class
FROM state_scores, breaks
