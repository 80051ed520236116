WITH @route_vertices@
SELECT src, dst, src_state, dst_state, weight FROM state_edges
