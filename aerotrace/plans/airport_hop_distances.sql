WITH RECURSIVE @route_graph@
SELECT source, target, hops FROM hops
