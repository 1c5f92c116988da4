"""Predefined queries. Each takes a SparkSession and an instance folder and returns a DataFrame for the whole instance.

The instance is both the source and the target of its past copy runs. Queries that wrap a job run it with default
settings and write its outputs to the shared scratch folder; call the job in `shelfscan.plans` directly to configure
these. The `sql` folder contains DuckDB SQL equivalents of most queries.
"""
