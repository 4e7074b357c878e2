"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Each ``<topic>_sql`` module holds DuckDB reference implementations of that topic's queries, where
they can be expressed in SQL. The tests compare the query results against them.
"""
