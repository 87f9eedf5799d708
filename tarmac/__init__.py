"""tarmac: on-time flight performance analytics on Apache Spark.

The library loads carrier on-time reports (raw CSV extract text, zip archives or
Parquet tables), cleans and profiles them, ranks carriers and routes by delay,
analyses the airport network as a graph (PageRank, degrees, motifs, node-link
export for a route map) and trains, compares and applies regression models of
departure delay.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions or Spark ML stages, so Catalyst plans, prunes and
distributes the work.

Packages:

* ``tarmac.sources``   - reading tables, parsing extract text and archives.
* ``tarmac.functions`` - column expressions shared by the operators.
* ``tarmac.operators`` - DataFrame operators (cleaning, profiling, rankings,
  routes, graph, route map, versions, sketches, models).
* ``tarmac.streaming`` - Structured Streaming jobs over arriving deliveries.
* ``tarmac.plans``     - runnable queries and jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
