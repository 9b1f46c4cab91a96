"""Data sources and sinks: the message topic, location files, Parquet directories and databases."""
