"""Airline on-time analytics on Spark.

The package turns raw monthly on-time records into typed, de-duplicated
flights and computes traffic, delay, time-series, geographic and
route-network reports from them.  Every step is a DataFrame transformation,
so Catalyst plans it and the cluster runs it; nothing is collected to the
driver except scalar control values (for example, whether a graph search
frontier is empty).

Layout:

* ``sources``    readers and writers: raw on-time lines, airports, state
                 shapes, CSV / GeoJSON / network-text sinks
* ``functions``  column expressions: lenient number and date parsing,
                 route keys, point-in-polygon
* ``operators``  DataFrame-to-DataFrame building blocks: current flights,
                 traffic and delay aggregates, time series, geography,
                 graphs, sketches, clusters
* ``plans``      the named jobs, each a function ``(spark, tables_dir)``
                 returning a DataFrame, and their reference SQL
* ``streaming``  incremental ingestion of arriving on-time files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
