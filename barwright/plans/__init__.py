"""Predefined queries over a directory of market-data tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write or
stream use a fresh workspace under `spark.checkpoint.dir` and return the data they wrote. The
`*_sql` modules define the same results in DuckDB SQL, as an independent reference for tests.
"""
