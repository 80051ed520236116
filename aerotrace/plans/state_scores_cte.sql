-- Fragment: hop distances on the state graph and one score per state.
@route_vertices@,
s_edges AS (SELECT DISTINCT src, dst FROM state_edges),
s_vertices AS (SELECT src AS id FROM s_edges UNION SELECT dst FROM s_edges),
s_walks(source, target, hops) AS (
    SELECT id, id, 0 FROM s_vertices
    UNION
    SELECT w.source, e.dst, w.hops + 1
    FROM s_walks w JOIN s_edges e ON e.src = w.target
    WHERE w.hops < (SELECT count(*) FROM s_vertices)
),
s_hops AS (SELECT source, target, min(hops) AS hops FROM s_walks GROUP BY source, target),
state_scores AS (
    SELECT r.state, h.source AS airport, sum(h.hops) / count(*) AS score, count(*) AS reachable
    FROM s_hops h
    JOIN (SELECT DISTINCT rep, state FROM vertex_map WHERE state IS NOT NULL) r ON r.rep = h.source
    GROUP BY r.state, h.source
)
