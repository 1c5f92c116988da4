"""Queries for shelf metrics by store, category and section."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscan.models.post_compliance import estimate_post_compliance
from shelfscan.models.segments import segment_stores
from shelfscan.operators import daily, reports, shelves
from shelfscan.sources.instance import Instance


def store_compliance_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Return each store's monthly compliance and availability before and after shelf work."""
    return daily.store_scorecard(Instance.open(spark, location))


def compliance_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compare each store planogram's daily compliance with its trailing week and its last value after shelf work."""
    return daily.compliance_trend(Instance.open(spark, location).daily_compliance)


def category_shelf_totals(spark: SparkSession, location: str) -> DataFrame:
    """Roll up correct, misplaced, out-of-stock and empty facings by category and store, by category, and overall."""
    return shelves.category_totals(Instance.open(spark, location))


def out_of_stock_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Find each store's ten sections with the most out-of-stock facings."""
    return shelves.out_of_stock_hotspots(Instance.open(spark, location))


def shelf_latest_state(spark: SparkSession, location: str) -> DataFrame:
    """Return each section's latest observed state and the time since its last scan."""
    return shelves.latest_state(Instance.open(spark, location))


def category_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Find mismatches between the selected category and the matched planogram's category."""
    return shelves.category_mismatches(
        reports.scan_categories(Instance.open(spark, location))
    )


def approx_store_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate distinct counts of reported scans, sections and store planograms, per store and overall."""
    return shelves.approx_coverage(Instance.open(spark, location))


def approx_compliance_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate lower, middle and upper quantiles of each planogram's compliance rate."""
    return shelves.approx_compliance_quantiles(
        Instance.open(spark, location).compliance_reports
    )


def post_compliance_estimate(
    spark: SparkSession, location: str, holdout_start: date = date(2025, 9, 1)
) -> DataFrame:
    """Estimate compliance after shelf work. The reports show this value as 0 when it is missing."""
    return estimate_post_compliance(Instance.open(spark, location), holdout_start)


def store_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster stores into four segments by compliance and availability."""
    return segment_stores(Instance.open(spark, location))
