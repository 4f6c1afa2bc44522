"""Predefined queries over a directory of input tables, each a function of `(spark, data_dir)`.

Queries that publish tables write to a new warehouse under ``spark.checkpoint.dir``. The ``sql``
directory has DuckDB reference implementations of most queries, which the tests compare against.
"""
