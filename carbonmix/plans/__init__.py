"""Predefined jobs and reports. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

The input directory is never modified: plans that write create a new store in the shared work directory and
return the data read back from it. Each `*_sql` module is an independent DuckDB SQL reference implementation of
the corresponding module, which the tests use to check its results.
"""
