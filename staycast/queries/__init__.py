"""Predefined queries over a directory of project tables, each called as ``query(spark, data_dir)``.

Queries that write files use a new directory under ``spark.checkpoint.dir``. To choose the output
paths, call the job in ``staycast.plans`` or ``staycast.streaming`` instead. Each module has a
companion ``_sql`` module with a DuckDB reference implementation that the tests compare against.
"""
