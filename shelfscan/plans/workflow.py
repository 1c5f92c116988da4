"""End-to-end copy workflow: validate requests, write initial mappings, copy, write updated mappings and compare."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from shelfscan.functions.measures import total
from shelfscan.operators import requests
from shelfscan.operators.mappings import (
    INITIAL_MAPPING,
    UPDATED_MAPPING,
    initial_mapping,
)
from shelfscan.plans.compare import compare_scans
from shelfscan.plans.copy import copy_requests
from shelfscan.plans.remote_copy import ServiceRoute, copier_for
from shelfscan.plans.result import JobResult
from shelfscan.sources import csv_files
from shelfscan.sources.database import Database
from shelfscan.sources.instance import Instance
from shelfscan.sources.paths import next_available_path
from shelfscan.sources.scratch import materialize
from shelfscan.sources.target import CopyTarget, RouteError

_COUNT_COLUMNS = (
    "initial_lines",
    "mapping_lines",
    "source_rows",
    "target_rows",
    "analysis_rows",
    "matched_rows",
)


def check_requests(
    runs_df: DataFrame, source: Instance, folder: str, run_stamp: str | None = None
) -> JobResult:
    """Validate each request and write the raw input of rejected requests to `rejected_requests_<run stamp>`."""
    path = csv_files.csv_path(
        folder, "rejected_requests", csv_files.checked_run_stamp(run_stamp)
    )
    outputs = {
        "rejected requests": csv_files.write_csv(requests.rejected_runs(runs_df), path)
    }
    validation_df = requests.validate_requests(runs_df, source.scans)
    totals = validation_df.selectExpr(
        "count_if(accepted) AS accepted", "count_if(NOT accepted) AS rejected"
    ).first()
    return JobResult(validation_df, totals.asDict(), outputs).logged("request check")


def _mapping_folder(run_folder: str) -> str:
    return posixpath.join(run_folder, "mappings")


def _analyse(
    source: Instance,
    target: Instance | Database,
    mappings_df: DataFrame,
    run_folder: str,
    run_stamp: str | None,
) -> JobResult:
    if isinstance(target, Database):
        target = target.open(source.spark, mappings_df.select("target_scan_id"))
    return compare_scans(
        source, target, mappings_df, run_folder, run_stamp, details_by_run=True
    )


def analyse_run_folder(
    source: Instance,
    target: Instance | Database,
    run_folder: str,
    run_stamp: str | None = None,
) -> JobResult:
    """Compare the scans in a previous workflow's mapping files, e.g. once the target has generated their reports.

    A database target is queried only for the copies listed in those files and the rows needed for their reports.
    """
    mappings_df = csv_files.read_mapping_history(
        source.spark, _mapping_folder(run_folder)
    )
    return _analyse(source, target, mappings_df, run_folder, run_stamp)


def _report_lines(analysis: JobResult) -> list[DataFrame]:
    """Return one row per data row of each analysis CSV, with indicator columns for the counts it contributes to."""
    indicator_exprs = {
        "source_scandetails": ["1 AS source_rows"],
        "target_scandetails": ["1 AS target_rows"],
        "analysis_with_comments": [
            "1 AS analysis_rows",
            "int(matched) AS matched_rows",
        ],
    }
    return [
        analysis.reports[name].selectExpr("run_id", *exprs)
        for name, exprs in indicator_exprs.items()
    ]


def copy_and_compare(
    runs_df: DataFrame,
    source: Instance,
    target: CopyTarget,
    results_folder: str,
    analyse: bool = True,
    run_stamp: str | None = None,
    retry_wait: float = 0.0,
    route: ServiceRoute | None = None,
    target_database: Database | None = None,
) -> JobResult:
    """Run every accepted request, write the outputs to `run_<run stamp>` and return output row counts per request.

    Safe to rerun after an interruption: outputs are rewritten to a new folder and no duplicate copies are created.

    If `route` is given, its services copy the scans and the target folder stores only progress state. The copies are
    then read from `target_database` for comparison. Copies that are not yet in the database are not `matched`.
    """
    if target_database and not route:
        raise RouteError(
            "without services the copies get local ids, which name other scans in the target's database"
        )
    if analyse and route and not target_database:
        raise RouteError(
            "copies that go through a service can be compared only with the target's database"
        )
    spark, run_stamp = source.spark, csv_files.checked_run_stamp(run_stamp)
    run_folder = next_available_path(
        spark, posixpath.join(results_folder, f"run_{run_stamp}")
    )
    outputs = {
        "mappings": _mapping_folder(run_folder),
        "rejected requests": target.table("rejected_requests").path,
    }
    initial_name, updated_name = (
        csv_files.csv_name(kind, run_stamp)
        for kind in (INITIAL_MAPPING, UPDATED_MAPPING)
    )

    accepted_df = requests.accepted_runs(runs_df)
    initial_mapping_df = initial_mapping(
        requests.parse_id_tokens(accepted_df)
    ).withColumn("file_name", lit(initial_name))
    csv_files.write_run_mappings(initial_mapping_df, outputs["mappings"], ["position"])
    ledger_df = copy_requests(runs_df, source, target, retry_wait, copier_for(route))
    updated_mapping_df = ledger_df.filter("status = 'created'").withColumn(
        "file_name", lit(updated_name)
    )
    csv_files.write_run_mappings(
        updated_mapping_df, outputs["mappings"], ["source_scan_id"]
    )

    mappings_df = csv_files.read_mapping_history(spark, outputs["mappings"])
    indicator_dfs = [
        accepted_df.selectExpr(
            "run_id", *(f"0 AS {column}" for column in _COUNT_COLUMNS)
        ),
        mappings_df.selectExpr(
            "run_id",
            f"int(file_name = '{initial_name}') AS initial_lines",
            f"int(file_name = '{updated_name}') AS mapping_lines",
        ),
    ]
    if analyse:
        analysis = _analyse(
            source,
            target_database or target.as_instance(),
            mappings_df,
            run_folder,
            run_stamp,
        )
        indicator_dfs += _report_lines(analysis)
        outputs |= analysis.outputs
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indicator_dfs
    )
    counts_df = materialize(
        combined_df.groupBy("run_id").agg(*map(total, _COUNT_COLUMNS)),
        "workflow_counts",
    )
    totals = counts_df.agg(
        count("*").alias("runs"), *map(total, _COUNT_COLUMNS)
    ).first()
    return JobResult(counts_df, totals.asDict(), outputs).logged("workflow")
