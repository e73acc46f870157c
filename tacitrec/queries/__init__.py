"""Queries that apply the library to a ticket shop's tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``. Queries write any output to a new scratch folder; use the jobs
in :mod:`tacitrec.plans` to choose the output folder. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL, which the tests use as a reference.
"""
