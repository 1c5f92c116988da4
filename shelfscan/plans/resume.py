"""Job that resumes interrupted copy runs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfscan.operators.checkpoints import read_checkpoints, split_work
from shelfscan.operators.copying import COPY_KEY, work_for_requests
from shelfscan.operators.joins import anti_join
from shelfscan.operators.mappings import UPDATED_MAPPING
from shelfscan.operators.requests import accepted_runs, requested_scans
from shelfscan.plans.remote_copy import ServiceRoute, copier_for
from shelfscan.plans.result import JobResult, label_counts, logger
from shelfscan.sources.csv_files import (
    checked_run_stamp,
    csv_name,
    write_csv,
    write_run_mappings,
)
from shelfscan.sources.instance import Instance
from shelfscan.sources.paths import next_available_path
from shelfscan.sources.scratch import materialize
from shelfscan.sources.target import CopyTarget


def resume_runs(
    runs_df: DataFrame,
    source: Instance,
    target: CopyTarget,
    restart: bool = False,
    run_stamp: str | None = None,
    retry_wait: float = 0.0,
    route: ServiceRoute | None = None,
) -> JobResult:
    """Copy the pending batches of every checkpointed run, or all of their batches if `restart` is set.

    Scans in completed batches get the status `kept`, with the target ID from the checkpoint, or `closed`. They are
    tracked in a separate ledger so that a later restart still copies them. Runs with an unreadable checkpoint are
    reported and restarted from the beginning. Each run's mapping, including both kept and new pairs, is written to
    `resumed_<run stamp>` in the target folder, and the run is then marked as finished. If `route` is given, its
    services copy the scans and assign their IDs, and the target folder stores only progress state.
    """
    run_stamp = checked_run_stamp(run_stamp)
    folder = next_available_path(
        source.spark, posixpath.join(target.location, f"resumed_{run_stamp}")
    )
    copy_ledger, checkpoint_ledger, finished_runs = map(
        target.table, ("copy_ledger", "checkpoint_ledger", "finished_runs")
    )
    interrupted_df = runs_df.filter("checkpoint_json IS NOT NULL")
    unfinished_df = anti_join(interrupted_df, finished_runs.read(), ["run_id"])
    outputs = {
        "ledger": copy_ledger.path,
        "mappings": posixpath.join(folder, "mappings"),
    }

    checkpoints_df = materialize(
        read_checkpoints(unfinished_df.limit(0) if restart else unfinished_df),
        "checkpoints",
    )
    unreadable_df = checkpoints_df.filter("NOT readable").select("run_id")
    if unreadable_count := unreadable_df.count():
        outputs["unreadable checkpoints"] = write_csv(
            unreadable_df, posixpath.join(folder, "unreadable_checkpoints.csv")
        )
        logger.info(
            "resume: %d runs start afresh because their checkpoint is unreadable",
            unreadable_count,
        )

    completed_df, pending_df = split_work(
        work_for_requests(requested_scans(unfinished_df, source.scans)), checkpoints_df
    )
    completed_df = materialize(completed_df, "completed")
    checkpoint_ledger.append_new(completed_df, COPY_KEY)
    # Also finish any copies started by an interrupted restart.
    started_df = completed_df.join(
        copy_ledger.read(), list(COPY_KEY), "left_semi"
    ).select(*pending_df.columns)
    copier_for(route)(
        source,
        target,
        materialize(pending_df.union(started_df), "open_work"),
        retry_wait,
    )

    copied_df = copy_ledger.read()
    outcomes_df = copied_df.unionByName(
        anti_join(checkpoint_ledger.read(), copied_df, COPY_KEY),
        allowMissingColumns=True,
    )
    pairs_df = outcomes_df.join(unfinished_df, "run_id", "left_semi").filter(
        "target_scan_id IS NOT NULL"
    )
    mapping_df = pairs_df.withColumn(
        "file_name", lit(csv_name(UPDATED_MAPPING, run_stamp))
    )
    write_run_mappings(mapping_df, outputs["mappings"], ["source_scan_id"])
    finished_runs.append(accepted_runs(unfinished_df))

    result_df = (
        outcomes_df.join(interrupted_df, "run_id", "left_semi")
        .withColumn("kept_target_id", expr("if(status = 'kept', target_scan_id, NULL)"))
        .select(
            "run_id",
            "source_scan_id",
            "batch",
            "status",
            "kept_target_id",
            "target_scan_id",
        )
    )
    totals = label_counts(result_df, "status") | {
        "unreadable_checkpoints": unreadable_count
    }
    return JobResult(result_df, totals, outputs).logged("resume")
