"""Predefined queries. Each takes a Spark session and a data directory, and returns a DataFrame.

They connect the input tables to the operators, jobs and streams. Queries that write use a new temporary store
under ``spark.checkpoint.dir`` and never modify the data directory; for persistent tables, use the CLI or run
the jobs directly. Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL, which the tests use
as an independent reference implementation.
"""
