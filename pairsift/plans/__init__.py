"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that also write data take an optional `output` directory, which defaults to a scratch path.
Where a result can be expressed in SQL, a sibling `_sql` module provides the DuckDB reference query.
"""
