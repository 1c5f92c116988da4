"""Queries for the scan reports and their underlying datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import facts, logs, reports
from shelfscan.plans.report import write_detailed_report, write_essential_report
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import scratch_path


def scan_report_essential(spark: SparkSession, location: str) -> DataFrame:
    """Write the 12-column report of compliance and availability before and after shelf work."""
    return write_essential_report(
        Instance.open(spark, location), scratch_path(spark, "results")
    ).rows


def scan_report_detailed(spark: SparkSession, location: str) -> DataFrame:
    """Write the 24-column report with shelf counts, the additional-section flag and the latest log."""
    return write_detailed_report(
        Instance.open(spark, location), scratch_path(spark, "results")
    ).rows


def scan_facts_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Denormalize every scan into the 36 columns that both reports are built from."""
    return reports.enriched_facts(Instance.open(spark, location))


def report_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the reports' control totals: rows, scans, sections and rows flagged as additional."""
    return reports.report_summary(Instance.open(spark, location))


def scan_sections(spark: SparkSession, location: str) -> DataFrame:
    """List each scan's sections and flag additional placements."""
    return reports.scan_sections(Instance.open(spark, location))


def scan_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return each scan's user-selected category alongside the category of each matched planogram."""
    return reports.scan_categories(Instance.open(spark, location))


def majority_log_entries(spark: SparkSession, location: str) -> DataFrame:
    """Explode the majority logs into one row per log and scan, with the mapping method."""
    return logs.log_entries(Instance.open(spark, location).majority_logs)


def map_by_from_history(spark: SparkSession, location: str) -> DataFrame:
    """Derive each scan's mapping method from the full log history; the report uses only the latest log."""
    instance = Instance.open(spark, location)
    return logs.map_by_history(facts.reported_scans(instance), instance.majority_logs)
