"""Jobs and queries, with one subpackage per domain.

In each subpackage, ``queries`` contains functions of ``(spark, data_dir)`` that read tables from a
data directory and return a DataFrame. Intermediate results are written to scratch space. The other
modules contain the core logic, as functions of DataFrames and output directories. ``sql`` provides
reference implementations of the queries in plain DuckDB SQL, which the tests compare against.
"""
