"""Predefined queries. Each takes a SparkSession and a folder of datasets, and returns a DataFrame.

Queries that write use a new scratch folder and never modify the input datasets. Most queries have a matching
``*_SQL`` constant: a reference implementation in plain DuckDB SQL, not tuned for scale, that the tests compare against.
"""
