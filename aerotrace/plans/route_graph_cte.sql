-- Fragment: directed route edges and all shortest hop counts by recursion.
@current_flights@,
edges AS (SELECT DISTINCT origin AS src, dest AS dst FROM flights),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
walks(source, target, hops) AS (
    SELECT id, id, 0 FROM vertices
    UNION
    SELECT w.source, e.dst, w.hops + 1
    FROM walks w JOIN edges e ON e.src = w.target
    WHERE w.hops < (SELECT count(*) FROM vertices)
),
hops AS (
    SELECT source, target, CAST(min(hops) AS INTEGER) AS hops FROM walks GROUP BY source, target
)
