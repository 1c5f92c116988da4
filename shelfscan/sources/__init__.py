"""Data sources and sinks: Parquet, CSV, databases, image folders and web services."""
