"""Retry copies that earlier runs did not complete.

In a regular copy, every outcome is terminal for its run. Follow-ups use a separate ledger in which only failures are
retryable: each subsequent follow-up retries the failed scans and leaves all other scans and their ids unchanged.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from shelfscan.operators import calls, copying, mappings, requests
from shelfscan.operators.copying import COPY_KEY
from shelfscan.operators.mappings import PAIR_COLUMNS, UPDATED_MAPPING
from shelfscan.operators.ranking import first_per_group
from shelfscan.plans.copy import new_ledger_rows, publish
from shelfscan.plans.remote_copy import ServiceRoute, copy_again_through_service
from shelfscan.plans.result import JobResult, label_counts
from shelfscan.sources.csv_files import (
    checked_run_stamp,
    csv_name,
    write_csv,
    write_run_mappings,
)
from shelfscan.sources.instance import Instance, table_path
from shelfscan.sources.paths import next_available_path
from shelfscan.sources.scratch import materialize
from shelfscan.sources.target import CopyTarget, RouteError

_RUN_SCAN_KEY = ["source_scan_id", "run_id"]


def _get_latest_outcomes(target: CopyTarget, work_items: DataFrame) -> DataFrame:
    rows = (
        target.table("follow_up_ledger")
        .read()
        .join(work_items, list(COPY_KEY), "left_semi")
    )
    return first_per_group(rows, COPY_KEY, [desc("follow_up")])


def _retry_copies(
    source: Instance,
    target: CopyTarget,
    retryable: DataFrame,
    prior_pairs: DataFrame,
    retry_wait: float,
) -> DataFrame:
    """Copy the `retryable` scans in new batches and return the latest ledger row for each."""
    ledger = target.table("follow_up_ledger")
    work_items = materialize(copying.renumber_batches(retryable), "work")
    history = ledger.read()
    terminal_rows = history.filter("status != 'failed'")
    used_ids = [prior_pairs.select("target_scan_id")]
    if (
        new_rows := new_ledger_rows(
            source, target, work_items, terminal_rows, retry_wait, used_ids
        )
    ) is not None:
        follow_up_number = (history.select(F.max("follow_up")).first()[0] or 0) + 1
        ledger.append(new_rows.withColumn("follow_up", lit(follow_up_number)))
    outcomes = _get_latest_outcomes(target, work_items)
    publish(target, outcomes)
    return outcomes


def _write_report(
    target: CopyTarget, outcomes: DataFrame, prior_pairs: DataFrame, run_stamp: str
) -> JobResult:
    """Write the outcomes, per-run status counts, and each run's prior and new pairs to a new folder in the target."""
    folder = next_available_path(
        target.spark, posixpath.join(target.location, f"follow_up_{run_stamp}")
    )
    outputs = {
        "ledger": table_path(folder, "ledger"),
        "mappings": posixpath.join(folder, "mappings"),
    }
    outcomes.select(
        *("run_id", "source_scan_id", "batch", "status", "reason", "target_scan_id"),
        *(
            when(col("status") == "created", col(name)).alias(name)
            for name in ("store_id", "captured_at")
        ),
        *("source_file_ids", "payload"),
    ).write.parquet(outputs["ledger"])
    rows = target.spark.read.parquet(outputs["ledger"])

    pairs = prior_pairs.join(
        rows.select("run_id").distinct(), "run_id", "left_semi"
    ).select(*PAIR_COLUMNS)
    pairs = pairs.union(rows.filter("status = 'created'").select(*PAIR_COLUMNS))
    mapping_lines = pairs.withColumn(
        "file_name", lit(csv_name(UPDATED_MAPPING, run_stamp))
    )
    write_run_mappings(mapping_lines, outputs["mappings"], ["source_scan_id"])
    counts = (
        rows.groupBy("run_id", "status")
        .agg(count("*").alias("scan_count"))
        .orderBy("run_id", "status")
    )
    outputs["counts per run"] = write_csv(
        counts, posixpath.join(folder, "counts_per_run.csv")
    )
    return JobResult(rows, label_counts(rows, "status"), outputs).logged("follow-up")


def _closed_scans(call_log: DataFrame) -> DataFrame:
    """Return one row per run and non-retryable scan. Status `already_created` takes precedence over `exhausted`."""
    created = call_log.filter("stage = 'create' AND ok").selectExpr(
        "item_id AS source_scan_id", "run_id", "true AS made"
    )
    exhausted = (
        calls.retry_candidates(call_log)
        .filter("state = 'exhausted'")
        .selectExpr(*_RUN_SCAN_KEY, "false")
    )
    status = expr("if(bool_or(made), 'already_created', 'exhausted') AS status")
    return created.union(exhausted).groupBy(*_RUN_SCAN_KEY).agg(status)


def follow_up_runs(
    runs: DataFrame,
    mapping_lines: DataFrame,
    source: Instance,
    target: CopyTarget,
    run_stamp: str | None = None,
    retry_wait: float = 0.0,
    route: ServiceRoute | None = None,
) -> JobResult:
    """Copy the scans requested by `runs` (`copy_runs` schema) that are missing from their mappings.

    A scan is skipped if its run's call log shows it as `already_created` or its retries as `exhausted`. All outputs
    are written to `follow_up_<run stamp>` in the target's folder. With a `route`, the scans are copied through its
    services, which assign their ids, and the target's folder only tracks progress.
    """
    run_stamp = checked_run_stamp(run_stamp)
    non_retryable = _closed_scans(calls.logged_calls(runs))
    prior_pairs = materialize(mappings.mapped_pairs(mapping_lines), "pairs")
    work_items = copying.work_for_requests(requests.requested_scans(runs, source.scans))
    unmapped = materialize(
        work_items.join(prior_pairs, _RUN_SCAN_KEY, "left_anti").join(
            non_retryable, _RUN_SCAN_KEY, "left"
        ),
        "pending",
    )

    retryable = unmapped.filter("status IS NULL")
    if route is None:
        outcomes = _retry_copies(source, target, retryable, prior_pairs, retry_wait)
    else:
        copy_again_through_service(
            route, source, target, copying.renumber_batches(retryable), retry_wait
        )
        outcomes = _get_latest_outcomes(target, retryable)
    not_retried = unmapped.filter("status IS NOT NULL").select(*_RUN_SCAN_KEY, "status")
    return _write_report(
        target,
        outcomes.unionByName(not_retried, allowMissingColumns=True),
        prior_pairs,
        run_stamp,
    )


def follow_up_ledger(
    ledger: DataFrame,
    source: Instance,
    target: CopyTarget,
    run_stamp: str | None = None,
    retry_wait: float = 0.0,
) -> JobResult:
    """Retry the scans marked failed or skipped in an earlier copy's ledger, with the outputs of `follow_up_runs`.

    Raises `RouteError` if that copy went through a web service, since only that service can assign further ids.
    """
    if (
        service_row := ledger.filter("target_service IS NOT NULL")
        .select("target_service")
        .first()
    ):
        raise RouteError(
            f"this copy went to {service_row.target_service}, and needs its services to be followed up"
        )
    run_stamp = checked_run_stamp(run_stamp)
    prior_pairs = ledger.filter("status = 'created'")
    outcomes = _retry_copies(
        source,
        target,
        ledger.filter("status IN ('failed', 'skipped')"),
        prior_pairs,
        retry_wait,
    )
    return _write_report(target, outcomes, prior_pairs, run_stamp)
