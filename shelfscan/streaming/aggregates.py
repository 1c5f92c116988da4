"""Stateful streaming aggregations. Spark manages the state, and each micro-batch upserts only the changed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from shelfscan.operators.logs import recency
from shelfscan.operators.selection import is_completed
from shelfscan.session import settings_applied
from shelfscan.sources.tables import KeyedTable
from shelfscan.streaming.runner import start

_DAILY_COUNTS_SCHEMA = """
    store_id bigint, scan_day date, scan_count bigint, completed_count bigint, error_count bigint,
    first_at timestamp_ntz, last_at timestamp_ntz"""
_LATEST_LOGS_SCHEMA = "store_planogram_id bigint, log_id bigint, scan_created_date date, log_data string, log_count bigint"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only the state changes from each micro-batch.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def _upsert(
    changes: DataFrame, table: KeyedTable, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    return start(
        changes, lambda batch_df, _: table.replace(batch_df), checkpoint_dir, interval
    )


def daily_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `track_daily_counts`."""
    return KeyedTable(spark, path, _DAILY_COUNTS_SCHEMA, ["store_id", "scan_day"])


def track_daily_counts(
    scans: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain scan counts per store and creation date. Late-arriving scans update the row for their date."""
    counts = scans.groupBy("store_id", expr("date(created_at) AS scan_day")).agg(
        count("*").alias("scan_count"),
        count_if(is_completed()).alias("completed_count"),
        expr("count_if(status = 'error') AS error_count"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return _upsert(
        counts, daily_counts_table(scans.sparkSession, path), checkpoint_dir, interval
    )


def latest_logs_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `track_latest_logs`."""
    return KeyedTable(spark, path, _LATEST_LOGS_SCHEMA, ["store_planogram_id"])


def track_latest_logs(
    logs: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest log and the log count for each store planogram.

    Logs are deduplicated by ID however late they arrive. This keeps every ID in state, so RocksDB holds it off-heap.
    """
    deduplicated = (
        logs.withColumnRenamed("id", "log_id")
        .filter("store_planogram_id IS NOT NULL")
        .dropDuplicates(["log_id"])
    )
    aggregated = deduplicated.groupBy("store_planogram_id").agg(
        max_by(struct("log_id", "scan_created_date", "log_data"), recency()).alias(
            "newest"
        ),
        count("*").alias("log_count"),
    )
    changes = aggregated.select("store_planogram_id", "newest.*", "log_count")
    with settings_applied(logs.sparkSession, _ROCKSDB_SETTINGS):
        return _upsert(
            changes,
            latest_logs_table(logs.sparkSession, path),
            checkpoint_dir,
            interval,
        )
