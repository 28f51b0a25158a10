"""Batch jobs and reports, one package per domain.

Each module contains functions that implement the logic on DataFrames and paths, and named queries
that take `(spark, data_dir)` and apply it to the tables in a data directory. A `.sql` file next to a
module is the DuckDB reference implementation of the query with the same name, used by the tests.

Named queries write any tables, exports or logs to their `folder` argument, which defaults to
a new temporary directory under `spark.checkpoint.dir`.
"""
