"""Ready-to-run jobs: each takes ``(spark, tables_dir)``, reads the tables it
needs from that folder and returns the result as a lazy DataFrame.

Where a job's result can be stated in SQL, the SQL sits beside it as a
module-level constant named after what it computes. It is written for DuckDB
over the same tables registered as views under their names, and the test suite
compares each job with it.
"""
