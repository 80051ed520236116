WITH RECURSIVE @route_graph@
SELECT source AS airport, sum(hops) / count(*) AS score, count(*) AS reachable
FROM hops GROUP BY source
