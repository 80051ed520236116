-- Fragment: route edges, vertices with coordinates and state, and the
-- contraction map (merge list first, then one vertex per state).
@current_flights@,
@airport_states@,
route_edges AS (
    SELECT origin AS src, dest AS dst, count(*) AS weight FROM flights GROUP BY origin, dest
),
attributes AS (
    SELECT airport_code AS id, longitude AS x, latitude AS y, state
    FROM airport_states
    QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY airport_name) = 1
),
route_vertices AS (
    SELECT v.id, a.x, a.y, a.state
    FROM (SELECT src AS id FROM route_edges UNION SELECT dst FROM route_edges) v
    LEFT JOIN attributes a USING (id)
),
merge_targets AS (
    SELECT merge_code AS id, min(keep_code) AS keep FROM airport_merges GROUP BY merge_code
),
merged AS (
    SELECT v.id, coalesce(m.keep, v.id) AS merged_id
    FROM route_vertices v LEFT JOIN merge_targets m USING (id)
),
merged_states AS (
    SELECT m.id, m.merged_id, a.state
    FROM merged m LEFT JOIN attributes a ON a.id = m.merged_id
),
vertex_map AS (
    SELECT id, state,
        CASE WHEN state IS NULL THEN merged_id
             ELSE min(merged_id) OVER (PARTITION BY state) END AS rep
    FROM merged_states
),
state_edges AS (
    SELECT s.rep AS src, d.rep AS dst, s.state AS src_state, d.state AS dst_state,
        CAST(sum(e.weight) AS BIGINT) AS weight
    FROM route_edges e
    JOIN vertex_map s ON s.id = e.src
    JOIN vertex_map d ON d.id = e.dst
    GROUP BY ALL
)
