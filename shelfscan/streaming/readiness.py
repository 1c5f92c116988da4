"""Incrementally join streaming scans with their compliance reports.

A report may arrive at any time before or after its scan, so a stream-stream join would need unbounded state.
Instead, reports are aggregated into one stored row per realogram, and each micro-batch upserts the affected scans.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfscan.operators.joins import skew_join
from shelfscan.operators.pruning import prune_by_ids
from shelfscan.operators.selection import is_completed
from shelfscan.sources.instance import Instance
from shelfscan.sources.tables import KeyedTable
from shelfscan.streaming.runner import start

_REPORT_TOTALS_SCHEMA = (
    "report_count bigint, first_report_id bigint, pog_percentage double"
)
_SCAN_COLUMNS = ("scan_id", "realogram_id", "completed")


def _scan_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"scan_id bigint, realogram_id bigint, completed boolean, {_REPORT_TOTALS_SCHEMA}, state string"
    return KeyedTable(spark, path, schema, ["scan_id"], found_by="realogram_id")


def _totals(partial_totals: DataFrame) -> DataFrame:
    """Aggregate individual reports or previous totals into one row per realogram."""
    return partial_totals.groupBy("realogram_id").agg(
        expr("sum(report_count) AS report_count"),
        expr("min(first_report_id) AS first_report_id"),
        expr("min_by(pog_percentage, first_report_id) AS pog_percentage"),
    )


def scan_readiness(spark: SparkSession, path: str) -> DataFrame:
    """Return each scan's state: `ready` if it has reports, `overdue` if completed without any, else `waiting`."""
    return _scan_table(spark, path).read().drop("realogram_id", "completed")


def track_readiness(
    scans: DataFrame,
    reports: DataFrame,
    instance: Instance,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains the `scan_readiness` table from the scan and report streams.

    `instance` is used to check which realograms exist. It is re-read whenever a scan or one of its reports arrives.
    """
    scan_table = _scan_table(instance.spark, path)
    # The totals table is versioned by micro-batch ID, so it is stored alongside the stream's checkpoint.
    totals_path = posixpath.join(checkpoint, "realograms")
    schema = f"realogram_id bigint, {_REPORT_TOTALS_SCHEMA}"
    totals_table = KeyedTable(
        instance.spark, totals_path, schema, ["realogram_id"], found_by="realogram_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_totals = _totals(
            batch_df.filter("scan_id IS NULL AND realogram_id IS NOT NULL")
        )
        updated_ids = new_totals.select("realogram_id")
        totals_table.replace(
            _totals(totals_table.read(matching=updated_ids).unionByName(new_totals)),
            version=batch_id,
        )

        realogram_ids = batch_df.select("realogram_id").distinct()
        existing_ids = prune_by_ids(
            instance.refresh("realogram_bays").select("realogram_id"), realogram_ids
        )
        new_scans = batch_df.filter("scan_id IS NOT NULL").select(*_SCAN_COLUMNS)
        affected_scans = new_scans.union(
            scan_table.read(matching=updated_ids).select(*_SCAN_COLUMNS)
        ).distinct()
        state_expr = "CASE WHEN report_count > 0 THEN 'ready' WHEN completed THEN 'overdue' ELSE 'waiting' END AS state"
        totals = totals_table.read(matching=realogram_ids).join(
            existing_ids, "realogram_id", "left_semi"
        )
        updated_scans = skew_join(affected_scans, totals, "realogram_id")
        scan_table.replace(
            updated_scans.fillna(0, ["report_count"]).selectExpr("*", state_expr)
        )

    scan_events = scans.select("id", "active_realogram_id", is_completed()).toDF(
        *_SCAN_COLUMNS
    )
    report_events = reports.selectExpr(
        "realogram_id",
        "1L AS report_count",
        "id AS first_report_id",
        "coalesce(compliance_rate, 0) AS pog_percentage",
    )
    events = scan_events.unionByName(report_events, allowMissingColumns=True)
    return start(events, process_batch, posixpath.join(checkpoint, "stream"), interval)
