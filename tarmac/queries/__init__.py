"""Ready-made queries over a folder of tables.

Each query takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
tables as ``<name>.parquet`` (``raw_flights``, ``staged_stats``,
``warehouse_stats``) and returns a lazy DataFrame.
"""
