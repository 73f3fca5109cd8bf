"""Built-in queries: functions that take ``(spark, data_dir)`` and run against a directory of input tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Each query module has a companion
``*_sql`` module with reference implementations in DuckDB SQL, which the tests use to verify the results.
"""
