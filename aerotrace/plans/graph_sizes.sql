WITH @route_vertices@
SELECT 'airports' AS graph,
    (SELECT count(*) FROM (SELECT src FROM route_edges UNION SELECT dst FROM route_edges)) AS vertices,
    (SELECT count(*) FROM route_edges) AS edges
UNION ALL
SELECT 'states',
    (SELECT count(*) FROM (SELECT src FROM state_edges UNION SELECT dst FROM state_edges)),
    (SELECT count(*) FROM state_edges)
