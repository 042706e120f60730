"""Ready-to-run queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries whose jobs write tables use a new directory under the session's shared directory. The
``*_sql`` modules hold the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
