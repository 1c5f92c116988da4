"""Streaming jobs that process scan copy requests and evaluate copies as their mapping rows arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscan.operators.comparison import build_sides, with_verdict, verdict_inputs
from shelfscan.operators.mappings import current_mapping
from shelfscan.plans.copy import copy_requests
from shelfscan.plans.remote_copy import ServiceRoute, copier_for
from shelfscan.sources.instance import Instance
from shelfscan.sources.schemas import TABLES
from shelfscan.sources.scratch import materialize
from shelfscan.sources.tables import KeyedTable
from shelfscan.sources.target import CopyTarget
from shelfscan.streaming.runner import start

_VERDICTS_SCHEMA = "run_id bigint, source_scan_id bigint, target_scan_id bigint, file_name string, comment string"


def process_copy_requests(
    runs: DataFrame,
    source: Instance,
    target: CopyTarget,
    checkpoint_dir: str,
    interval: str | None = None,
    retry_wait: float = 5.0,
    route: ServiceRoute | None = None,
) -> StreamingQuery:
    """Process a stream of copy requests. The target's ledger makes micro-batch replays idempotent.

    If `route` is set, scans are copied through its services and the target folder stores only the ledger and call log.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        copy_requests(
            batch_df.dropDuplicates(["run_id"]),
            source.reopened(),
            target,
            retry_wait,
            copier_for(route),
        )

    return start(runs, process_batch, checkpoint_dir, interval)


def copy_verdicts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `track_copy_verdicts`.

    It holds one verdict per run and source scan whose currently mapped target scan exists.
    """
    return KeyedTable(spark, path, _VERDICTS_SCHEMA, ["run_id"])


def track_copy_verdicts(
    mapping_rows: DataFrame,
    source: Instance,
    target: Instance,
    path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain copy verdicts from a stream of mapping rows, comparing source and target as of each micro-batch.

    A single row can change which mapping file is current and invalidate all verdicts for its run. Each micro-batch
    therefore recomputes the verdicts of the affected runs from their full mapping history.
    """
    spark = mapping_rows.sparkSession
    history = KeyedTable(
        spark,
        posixpath.join(checkpoint_dir, "runs"),
        TABLES["scan_mappings"],
        ["run_id"],
        found_by="run_id",
    )
    verdicts = copy_verdicts_table(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_runs = batch_df.select("run_id").distinct()
        run_mappings = materialize(
            history.read(matching=affected_runs).unionByName(batch_df).distinct(),
            "lines",
        )
        history.replace(run_mappings, version=batch_id)
        mapping = materialize(
            current_mapping(run_mappings).filter("target_scan_id IS NOT NULL"),
            "mapping",
        )
        refreshed = {instance: instance.reopened() for instance in {source, target}}
        side_metrics = build_sides(
            mapping, refreshed[source], refreshed[target], verdict_inputs
        )
        verdicts.replace(with_verdict(mapping, *side_metrics), clearing=affected_runs)

    return start(
        mapping_rows, process_batch, posixpath.join(checkpoint_dir, "stream"), interval
    )
