"""Airport punctuality analytics on Spark.

The package turns raw on-time flight records into per-airport daily
statistics (flights, delays, cancellations, diversions and their shares),
stages them as CSV, loads them into a warehouse table under several write
modes and audits every step.  Everything is expressed with the DataFrame
API so Catalyst plans the work and it scales out with the cluster.

Layout:

* ``functions`` - column expressions (flag parsing, rates, staged text parsing)
* ``sources``   - readers for flight files, staged batches and tables
* ``operators`` - DataFrame -> DataFrame building blocks (statistics, quality, profiling)
* ``plans``     - composite jobs (transform, load, refresh, incremental runs)
* ``streaming`` - Structured Streaming versions of the statistics
* ``queries``   - ready-made queries over a folder of tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
