-- Airports with a path both ways, from all shortest hop counts.
WITH RECURSIVE @route_graph@
SELECT a.source AS airport, min(a.target) AS group_code, count(*) AS group_size
FROM hops a JOIN hops b ON a.source = b.target AND a.target = b.source
GROUP BY a.source
