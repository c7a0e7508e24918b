"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

``tables`` describes the tables in that directory. The ``*_sql`` modules contain equivalent DuckDB
SQL queries, which the tests use as reference implementations.
"""
