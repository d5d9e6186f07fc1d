"""Named queries. Each takes ``(spark, data_dir)`` and runs operators or jobs on the warehouse.

Queries that write use a new directory under ``spark.checkpoint.dir`` and return their output.
A query ``name`` is paired with ``NAME_SQL``, an equivalent DuckDB reference query over views
named after the tables. The tests compare their results.
"""
