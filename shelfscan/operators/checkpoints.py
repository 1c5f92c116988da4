"""Parsing and analysis of the checkpoints that interrupted copy runs saved in `checkpoint_json`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, forall, lit, size, transform

from shelfscan.functions.json_values import (
    as_integer,
    as_list,
    as_whole_number,
    has_object,
    value_at,
    with_parsed_json,
)
from shelfscan.operators.joins import with_flag


def read_checkpoints(runs: DataFrame) -> DataFrame:
    """Parse each run's checkpoint into a `readable` flag, its `completed_batches` and its recorded `pairs`.

    A list is null if the checkpoint is unreadable or the key is missing. Mapping entries that are not exactly two
    integers are dropped.
    """
    batches, mapping = (
        as_list(value_at("checkpoint", key))
        for key in ("completed_batches", "scan_mapping")
    )
    entries = transform(mapping, lambda entry: transform(as_list(entry), as_integer))
    valid_pairs = F.filter(
        entries,
        lambda ids: (size(ids) == 2) & forall(ids, lambda value: value.isNotNull()),
    )
    return with_parsed_json(runs, "checkpoint", "checkpoint_json").select(
        "run_id",
        has_object("checkpoint").alias("readable"),
        transform(batches, as_whole_number).alias("completed_batches"),
        valid_pairs.alias("pairs"),
    )


def recorded_pairs(checkpoints: DataFrame) -> DataFrame:
    """Return the last checkpointed `target_scan_id` for each run and source scan."""
    pairs = checkpoints.selectExpr("run_id", "posexplode(pairs) AS (index, pair)")
    return pairs.groupBy("run_id", expr("pair[0] AS source_scan_id")).agg(
        expr("max_by(pair[1], index) AS target_scan_id")
    )


def split_work(
    work_items: DataFrame, checkpoints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split work items into those in completed batches and those still pending.

    A completed item has `status` "kept" with its recorded `target_scan_id`, or "closed" if none was recorded.
    """
    flagged = with_flag(
        work_items,
        "completed",
        checkpoints.selectExpr("run_id", "explode(completed_batches) AS batch"),
    )
    completed = flagged.filter("completed").join(
        recorded_pairs(checkpoints), ["run_id", "source_scan_id"], "left"
    )
    return (
        completed.selectExpr(
            *work_items.columns,
            "if(target_scan_id IS NULL, 'closed', 'kept') AS status",
            "target_scan_id",
        ),
        flagged.filter("NOT completed").select(*work_items.columns),
    )


def checkpoint_progress(work_items: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Count the scans a resume would keep, skip as closed or still copy, per interrupted run with work items."""
    completed, pending = split_work(work_items, checkpoints)
    scans = completed.unionByName(
        pending.withColumn("status", lit("open")), allowMissingColumns=True
    )
    counts = scans.groupBy("run_id").agg(
        F.max("batch").alias("batch_count"),
        expr("min(if(status = 'open', batch, NULL)) AS next_batch"),
        *(
            expr(f"count_if(status = '{status}') AS {status}_scans")
            for status in ("kept", "closed", "open")
        ),
    )
    return checkpoints.select("run_id", "readable").join(counts, "run_id")
