"""Entry points that run each job and report with default settings, given ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per input table. Jobs that write output use a new scratch directory
and read the output back to return it. Each ``*_sql`` module is an independent DuckDB SQL reference implementation
of the corresponding query module; the tests compare their results.
"""
