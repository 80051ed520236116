WITH @route_vertices@
SELECT state, list_sort(list(id)) AS airports, CAST(count(*) AS INTEGER) AS n_airports
FROM route_vertices WHERE state IS NOT NULL GROUP BY state
