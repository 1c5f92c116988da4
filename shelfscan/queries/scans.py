"""Queries that profile an instance and select scans for processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import integrity, selection
from shelfscan.operators.ranking import with_batches
from shelfscan.plans import choose
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import scratch_path


def instance_load(spark: SparkSession, location: str) -> DataFrame:
    """Validate each table against its declared schema and count its rows and keys."""
    return integrity.table_census(Instance.open(spark, location, verify=True))


def broken_references(spark: SparkSession, location: str) -> DataFrame:
    """Count the null and dangling foreign keys that cause empty report cells and missing images."""
    return integrity.broken_references(Instance.open(spark, location))


def scan_batches(spark: SparkSession, location: str) -> DataFrame:
    """Number all scans in ID order and assign them to the batches used in copy and export reporting."""
    return with_batches(
        Instance.open(spark, location).scans.selectExpr("id AS scan_id")
    )


def completed_scans(
    spark: SparkSession,
    location: str,
    start: str | None = "2025-08-01",
    end: str | None = "2025-08-31",
    store_id: int | None = 8,
) -> DataFrame:
    """List a store's completed scans with a report in a date range, newest first."""
    return choose.list_completed_scans(
        Instance.open(spark, location), start, end, store_id
    ).rows


def store_day_initial_mapping(
    spark: SparkSession, location: str, store_id: int = 8, day: str = "2025-08-15"
) -> DataFrame:
    """Select the scans for one store and day as input to a copy run, and write its initial mapping."""
    return choose.choose_store_day(
        Instance.open(spark, location), store_id, day, scratch_path(spark, "results")
    ).rows


def newest_scans_per_store_day(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten latest scans and the total scan count for each store and day."""
    return selection.latest_per_store_day(Instance.open(spark, location).scans)
