"""Filter scans by id, store, date and status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, desc_nulls_first, expr

from shelfscan.operators.ranking import top_per_group, with_ordinal
from shelfscan.operators.sizes import fits_broadcast
from shelfscan.sources.instance import Instance

# A list of ids, a materialized DataFrame with ids in its first column, or None for all scans.
ScanIds = Sequence[int] | DataFrame | None

# Lists of up to this many ids become an IN predicate, which is pushed down to skip Parquet row groups.
_FILTER_IDS = 10_000


def to_id_table(spark: SparkSession, scan_ids: Sequence[int] | DataFrame) -> DataFrame:
    """Convert scan ids to a DataFrame with a single `id` column."""
    ids = (
        scan_ids
        if isinstance(scan_ids, DataFrame)
        else spark.createDataFrame(scan_ids, "bigint")
    )
    return ids.select(ids.columns[0]).toDF("id")


def select_scans(instance: Instance, scan_ids: ScanIds) -> Instance:
    """Filter the instance to the scans in `scan_ids`. Duplicate and unknown ids are ignored.

    If the ids fit in a broadcast, the large related tables are also filtered as they are read,
    so a job on a few scans never shuffles the reports of unrelated scans.
    """
    if scan_ids is None:
        return instance
    if not isinstance(scan_ids, DataFrame) and len(scan_ids) <= _FILTER_IDS:
        id_literals = ", ".join(f"{scan_id:d}L" for scan_id in scan_ids) or "NULL"
        scans = instance.scans.filter(f"id IN ({id_literals})")
        scan_files = instance.scan_files.filter(f"scan_id IN ({id_literals})")
    else:
        ids = to_id_table(instance.spark, scan_ids)
        if not fits_broadcast(ids):
            return instance.with_tables(
                scans=instance.scans.join(ids.distinct(), "id", "left_semi")
            )
        scans = instance.scans.join(broadcast(ids), "id", "left_semi")
        scan_files = instance.scan_files.join(
            broadcast(ids.toDF("scan_id")), "scan_id", "left_semi"
        )

    # Safe to broadcast: each scan has at most one realogram, so the row count is bounded by the number of ids.
    realogram_ids = broadcast(scans.selectExpr("active_realogram_id AS realogram_id"))
    return instance.with_tables(scans=scans, scan_files=scan_files).with_filter(
        lambda table: table.join(realogram_ids, "realogram_id", "left_semi"),
        "realogram_bays",
        "compliance_reports",
    )


def is_completed() -> Column:
    """Return a predicate matching scans that are done and flagged as having a report."""
    return expr("status = 'done' AND has_report")


def scans_between(
    scans: DataFrame,
    start: date | None = None,
    end: date | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Filter scans by store and inclusive UTC date range. Filters set to None are skipped."""
    if start is not None:
        scans = scans.filter(f"created_at >= TIMESTAMP_NTZ '{start.isoformat()}'")
    if end is not None:
        scans = scans.filter(
            f"created_at < TIMESTAMP_NTZ '{end.isoformat()}' + INTERVAL 1 DAY"
        )
    if store_id is not None:
        scans = scans.filter(col("store_id") == store_id)
    return scans


def _newest_first() -> list[Column]:
    return [desc_nulls_first("created_at"), desc("scan_id")]


def with_newest_position(scans: DataFrame) -> DataFrame:
    """Add a `position` row number ordered by `created_at` descending, breaking ties by highest `scan_id`."""
    return with_ordinal(scans, "position", _newest_first())


def completed_scans(
    scans: DataFrame,
    start: date | None = None,
    end: date | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return the completed scans for a date range and store, numbered newest first."""
    completed = scans_between(scans, start, end, store_id).filter(is_completed())
    return with_newest_position(
        completed.selectExpr(
            "id AS scan_id", "store_id", "created_at", "status", "has_report"
        )
    )


def latest_per_store_day(scans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the latest `top_n` scans per store and day, with that group's full scan count in `day_total`."""
    group_key = ["store_id", "scan_day"]
    dated_scans = scans.selectExpr(
        "store_id", "date(created_at) AS scan_day", "id AS scan_id", "created_at"
    ).dropna()
    daily_totals = dated_scans.groupBy(*group_key).agg(count("*").alias("day_total"))
    latest = top_per_group(dated_scans, group_key, _newest_first(), top_n)
    return latest.join(daily_totals, group_key).select(
        *group_key, "position", "scan_id", "created_at", "day_total"
    )
