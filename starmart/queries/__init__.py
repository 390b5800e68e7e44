"""Predefined jobs: each takes a SparkSession and a data directory, and returns a DataFrame.

The directory holds the input tables as ``<table>.parquet``. Dates are pinned in
:mod:`starmart.queries.common`, so results are reproducible. Jobs that persist tables write them to
a new warehouse under ``spark.checkpoint.dir`` and read their results back from there.
"""
