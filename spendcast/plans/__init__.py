"""Predefined queries over a directory of shop tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new scratch directory and return the data read back from it. Each ``*_sql`` module provides DuckDB
reference SQL for the corresponding query module, where the results can be expressed in SQL, and
the tests compare the two.
"""
