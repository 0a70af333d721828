"""Play-log analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, built from Spark
SQL expressions and ``pyspark.ml``; nothing collects data to the driver apart
from scalars and a handful of cluster centres.

Layout:

* ``sources``   -- readers for the play log tables and raw landed files.
* ``functions`` -- column expressions shared by the operators (field splitting,
  number parsing, line classification, tokenizing).
* ``operators`` -- the analytics: ingest rules, rating and popularity
  aggregates, text counts, sketches, clustering, recommendation, merges.
* ``streaming`` -- the same work as continuously running Structured Streaming
  queries with checkpoints.
* ``plans``     -- ready-to-run jobs that read the tables from a folder and
  chain the operators.
* ``workdir``   -- where writing jobs keep checkpoints, ledgers and published
  tables: a fresh folder under the shared ``spark.checkpoint.dir`` per run.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
