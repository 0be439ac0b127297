"""Entry points for all jobs and reports, each taking a SparkSession and an input data directory.

Queries run as of `common.NOW`. Those that write use a new warehouse under `spark.checkpoint.dir`
and return the data read back from it, so the input directory is never modified. `sql/` contains
equivalent DuckDB queries that the tests use as a reference.
"""
