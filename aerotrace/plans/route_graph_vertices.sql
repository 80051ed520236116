WITH @route_vertices@
SELECT id, x, y, state FROM route_vertices
