"""Named queries: functions that take ``(spark, data_dir)`` and run operators and jobs on a directory of tables.

Queries that write data use a scratch directory under ``spark.checkpoint.dir``, which exists for the lifetime of the
application. Where a result can be specified exactly, a ``<NAME>_SQL`` constant next to the query holds the equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
