"""Batch jobs. Each takes a SparkSession and a data directory with one `<name>.parquet` file or directory per table.

Jobs that write output accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` directory contains DuckDB reference queries for the jobs that can be
expressed in SQL, and the tests compare job output against them.
"""
