"""Predefined queries over a data directory.

Every query is a function of ``(spark, data_dir)``, where the directory contains one ``<table>.parquet`` per table.
Queries that run a full job write to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a DuckDB reference
implementation, written for simplicity rather than scale. The tests compare the two.
"""
