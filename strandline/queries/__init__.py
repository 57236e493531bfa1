"""Predefined queries over a directory of the service's Parquet tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Those that also write files take an optional
`output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
