"""Reconcile a service copy's call log against the target's tables to resolve calls whose responses were lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, desc, lit

from shelfscan.operators.copying import COPY_KEY, RUN_KEY
from shelfscan.operators.joins import skew_join
from shelfscan.operators.ranking import first_per_group
from shelfscan.operators.reconciling import reconcile
from shelfscan.operators.selection import select_scans
from shelfscan.plans.result import JobResult, label_counts
from shelfscan.sources.csv_files import checked_run_stamp, csv_path, write_csv
from shelfscan.sources.database import Database
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize
from shelfscan.sources.target import CopyTarget, RouteError


def _load_candidate_scans(calls: DataFrame, target: Instance | Database) -> DataFrame:
    """Load target scans matching a scan or upload id returned by the calls. No others are fetched from a database."""

    def get_new_ids(stage: str, alias: str) -> DataFrame:
        return (
            calls.filter(col("ok") & (col("stage") == stage))
            .select(col("new_id").alias(alias))
            .distinct()
        )

    file_ids = get_new_ids("store", "file_id")
    is_database = isinstance(target, Database)
    links = (
        target.links_to(file_ids)
        if is_database
        else skew_join(target.scan_files, file_ids, "file_id", "left_semi")
    )
    scan_ids = materialize(
        get_new_ids("create", "scan_id").union(links.select("scan_id")).distinct(),
        "scan_ids",
    )
    return (
        target.open(calls.sparkSession, scan_ids)
        if is_database
        else select_scans(target, scan_ids)
    ).scans


def _build_recovery_calls(calls: DataFrame, recovered: DataFrame) -> DataFrame:
    """Build a successful call per recovered copy from its last failed call's metadata, with no attempt number."""
    call_columns = (
        "batch",
        "follow_up",
        "stage",
        "item_id",
        "source_service",
        "target_service",
        "called_at",
    )
    failed = calls.filter("stage = 'create' AND NOT ok").selectExpr(
        "item_id AS source_scan_id", *RUN_KEY, *call_columns
    )
    response = {
        "ok": lit(True),
        "new_id": col("target_scan_id"),
        "called_at": current_timestamp(),
    }
    return recovered.join(
        first_per_group(failed, COPY_KEY, [desc("called_at")]), list(COPY_KEY)
    ).withColumns(response)


def reconcile_copies(
    progress: CopyTarget, target: Instance | Database, run_stamp: str | None = None
) -> JobResult:
    """Reconcile the service copies in a progress folder against the target database or a snapshot of it.

    Result rows come from `reconcile`; unconfirmed rows are written to `reconciliation_<run stamp>` in the folder.
    Recovered scans are appended to the call log with their ids, so the next follow-up maps them instead of creating
    duplicates. The target is never modified: surplus scans are only reported.
    """
    run_stamp = checked_run_stamp(run_stamp)
    call_log = progress.call_log()
    call_log.recover()
    if (calls := call_log.table.read()).isEmpty():
        raise RouteError(f"{progress.location} holds no copy through a web service")
    reconciled = materialize(
        reconcile(calls, _load_candidate_scans(calls, target)), "reconciled"
    )
    call_log.table.append(
        _build_recovery_calls(calls, reconciled.filter("state = 'recovered'"))
    )

    rows = reconciled.drop("request")
    discrepancies = rows.filter("state != 'confirmed'").orderBy(
        *RUN_KEY, "source_scan_id", "target_scan_id"
    )
    outputs = {
        "findings": write_csv(
            discrepancies, csv_path(progress.location, "reconciliation", run_stamp)
        )
    }
    return JobResult(rows, label_counts(rows, "state"), outputs).logged(
        "reconciliation"
    )
