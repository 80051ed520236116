-- Every journey is followed flight by flight; the earliest of each pair and day is kept.
WITH RECURSIVE @timed_flights@,
journeys(day, source, target, arrives) AS (
    SELECT day, origin, dest, arrives FROM timed WHERE departs IS NOT NULL AND arrives IS NOT NULL
    UNION
    SELECT j.day, j.source, f.dest, f.arrives
    FROM journeys j JOIN timed f ON f.day = j.day AND f.origin = j.target AND f.departs >= j.arrives + 45
    WHERE f.arrives IS NOT NULL
)
SELECT day AS fl_date, source, target,
    CAST(min(arrives) - datediff('day', DATE '1970-01-01', day) * 1440 AS INTEGER) AS arrival
FROM journeys
WHERE source <> target
GROUP BY day, source, target
