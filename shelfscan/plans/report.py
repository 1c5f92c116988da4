"""Jobs that write the scan reports and incrementally refresh the stored report table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from shelfscan.operators import facts, reports
from shelfscan.operators.selection import ScanIds, select_scans
from shelfscan.operators.sizes import broadcast_size, fits_broadcast
from shelfscan.plans.result import JobResult
from shelfscan.session import run_concurrently
from shelfscan.sources.csv_files import checked_run_stamp, csv_path, write_csv
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize
from shelfscan.sources.tables import KeyedTable

_PREVIEW_ROWS = 5

# Approximate size in bytes of the range partition that each task sorts.
_RANGE_BYTES = 128 * 2**20

_STORED_REPORT_SCHEMA = """
    scan_id bigint, store_name string, category_id bigint, category_name string, store_planogram_id bigint,
    planogram_name string, section_id bigint, section_name string, pre_pog_percentage double,
    post_pog_percentage double, pre_osa_percentage double, post_osa_percentage double, refreshed boolean"""


def _range_sort(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort using range partitions that fit in memory.

    Spark would size the partitions by shuffle bytes, which understate memory use because repeated strings compress.
    """
    num_partitions = math.ceil(broadcast_size(df) / _RANGE_BYTES)
    use_default = num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        *([] if use_default else [num_partitions]), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _publish(
    report: DataFrame, path: str, enrich: Callable[[DataFrame], DataFrame] | None = None
) -> JobResult:
    """Write a report. `enrich` adds columns with a broadcast join to avoid materializing or shuffling them per row."""
    # Materialize first: the sort samples its input, and the control totals read it again.
    report_df = materialize(report, "report")
    sort_columns = ["scan_id", "section_id"]
    result_df, sorted_df, preview_df = (
        report_df,
        _range_sort(report_df, sort_columns),
        report_df.orderBy(*sort_columns).limit(_PREVIEW_ROWS),
    )
    if enrich:
        result_df, sorted_df, preview_df = (
            enrich(result_df),
            enrich(sorted_df).sortWithinPartitions(*sort_columns),
            enrich(preview_df),
        )
    outputs, totals, preview = run_concurrently(
        report_df.sparkSession,
        lambda: {} if report_df.isEmpty() else {"report": write_csv(sorted_df, path)},
        reports.control_totals(report_df).first,
        lambda: preview_df.orderBy(*sort_columns).take(_PREVIEW_ROWS),
    )
    return JobResult(result_df, totals.asDict(), outputs, preview)


def write_essential_report(
    instance: Instance,
    folder: str,
    run_stamp: str | None = None,
    scan_ids: ScanIds = None,
) -> JobResult:
    """Write the 12-column report, sorted by scan, to `source_scan_data_<run stamp>`. Skip the CSV if it is empty."""
    path = csv_path(folder, "source_scan_data", checked_run_stamp(run_stamp))
    return _publish(
        reports.essential_report(select_scans(instance, scan_ids)), path
    ).logged("essential report")


def write_detailed_report(
    instance: Instance,
    folder: str,
    run_stamp: str | None = None,
    scan_ids: ScanIds = None,
) -> JobResult:
    """Write the 24-column report, sorted by scan, to `scan_details_<run stamp>`. Skip the CSV if it is empty."""
    path = csv_path(folder, "scan_details", checked_run_stamp(run_stamp))
    filtered_instance = select_scans(instance, scan_ids)
    facts_df, labels_df = run_concurrently(
        instance.spark,
        partial(reports.unlabelled_facts, filtered_instance),
        lambda: materialize(reports.layout_labels(filtered_instance), "labels"),
    )
    if not fits_broadcast(labels_df):
        # The sort-merge join keeps rows that share a log adjacent, so the repeated log compresses well
        # in a table or shuffle.
        return _publish(
            reports.as_detailed_report(facts_df, labels_df.hint("merge")), path
        ).logged("detailed report")
    projected_df = facts_df.select(
        "planogram_id",
        *(name for name in facts_df.columns if name in reports.DETAILED_COLUMNS),
    )
    add_labels = partial(reports.as_detailed_report, labels=broadcast(labels_df))
    return _publish(projected_df, path, add_labels).logged("detailed report")


def stored_report(spark: SparkSession, path: str) -> KeyedTable:
    """Return the essential report table, whose rows are replaced by `scan_id`. `refreshed` flags the replaced rows."""
    return KeyedTable(spark, path, _STORED_REPORT_SCHEMA, ["scan_id"])


def store_report(instance: Instance, path: str) -> DataFrame:
    """Store the essential report for all scans and return the table."""
    table = stored_report(instance.spark, path)
    table.replace(
        reports.essential_report(instance).withColumn("refreshed", lit(False))
    )
    return table.read()


def refresh_report(instance: Instance, delivery: DataFrame, path: str) -> DataFrame:
    """Recompute the stored rows for scans affected by a batch of compliance reports and return the table.

    `instance` must already include the `delivery` batch. The refresh is idempotent.
    """
    affected_ids_df = facts.reported_scans(
        instance.with_tables(compliance_reports=delivery)
    ).select("scan_id")
    refreshed_df = reports.essential_report(
        select_scans(instance, materialize(affected_ids_df, "touched"))
    )
    table = stored_report(instance.spark, path)
    table.replace(refreshed_df.withColumn("refreshed", lit(True)))
    return table.read()
