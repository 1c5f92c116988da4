"""Report on, compare, copy and export retail shelf scans."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, struct

from shelfscan.functions.payloads import COPY_MODES, MAPPED
from shelfscan.operators import calls, files, integrity
from shelfscan.operators.copying import RUN_KEY
from shelfscan.operators.ranking import BATCH_SIZE
from shelfscan.operators.selection import ScanIds
from shelfscan.plans import (
    choose,
    compare,
    copy,
    export,
    follow_up,
    master_mapping,
    report,
    resume,
    snapshot,
    workflow,
)
from shelfscan.plans.download import download_images
from shelfscan.plans.reconcile import reconcile_copies
from shelfscan.plans.remote_copy import (
    ServiceRoute,
    copy_through_service,
    follow_up_through_service,
)
from shelfscan.plans.remote_export import ServiceExport
from shelfscan.plans.result import logger
from shelfscan.plans.store_day import run_store_day
from shelfscan.plans.sweep import sweep_images
from shelfscan.queries.catalogue import catalogue
from shelfscan.session import build_session
from shelfscan.sources import csv_files
from shelfscan.sources.database import Database
from shelfscan.sources.instance import (
    Instance,
    SchemaError,
    read_parquet,
    verify_tables,
)
from shelfscan.sources.schemas import TABLES
from shelfscan.sources.scratch import materialize, scratch_scope
from shelfscan.sources.target import CopyTarget, RouteError
from shelfscan.sources.web_service import CONCURRENCY, WebService
from shelfscan.streaming import aggregates, copies, exports, readiness
from shelfscan.streaming.runner import read_stream


def id_list(text: str) -> list[int]:
    """Parse comma-separated positive IDs. Blank tokens are skipped; any invalid token rejects the whole list."""
    tokens = [token.strip() for token in text.split(",") if token.strip()]
    if not tokens or not all(
        re.fullmatch(r"\+?[0-9]+", token) and 0 < int(token) < 2**63 for token in tokens
    ):
        raise ValueError(text)
    return [int(token) for token in tokens]


def json_file(path: str) -> dict:
    """Load settings from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


_ARGUMENT_SPECS = {
    "source": {"help": "folder of the instance to read"},
    "target": {"help": "folder of the instance that holds or receives the copies"},
    "copies": {
        "help": "folder of the instance that holds the copies, or the .json file of its database"
    },
    "output": {"help": "folder to write to"},
    "table": {"help": "folder of the stored table"},
    "run_folder": {"help": "the run_<stamp> folder that a workflow wrote"},
    "delivery": {"help": "Parquet file or folder with the new rows"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "report_arrivals": {
        "help": "folder in which Parquet files of compliance reports arrive"
    },
    "progress": {"help": "folder in which the stream saves how far it is"},
    "database": {
        "type": json_file,
        "help": "JSON file with url, and optionally properties, relations, connections",
    },
    "service": {
        "type": json_file,
        "help": "JSON file with the addresses and login of the instance's web service",
    },
    "name": {
        "choices": sorted(catalogue()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "store": {"type": choose.parse_store, "help": "store id"},
    "target_store": {
        "type": choose.parse_store,
        "help": "id of the store that receives the copies",
    },
    "source_ids": {"type": id_list, "help": "comma-separated ids of source scans"},
    "snapshot": {"help": "folder of the snapshot to fill"},
    "quarantine": {"help": "folder for the images that no scan uses"},
    "day": {"type": choose.parse_day, "help": "UTC day as YYYY-MM-DD"},
    "--store": {"type": choose.parse_store, "help": "store id (default: all)"},
    "--start": {"type": choose.parse_day, "help": "first UTC day"},
    "--end": {"type": choose.parse_day, "help": "last UTC day"},
    "--scan-ids": {"type": id_list, "help": "comma-separated scan ids (default: all)"},
    "--ids-from": {
        "help": "a mapping .csv whose source scans to take, in place of --scan-ids"
    },
    "--target-ids": {
        "type": id_list,
        "help": "comma-separated ids of target scans (default: all that are mapped)",
    },
    "--of-run": {
        "type": int,
        "default": 0,
        "help": "the run whose mapping pairs the scans, if there are several",
    },
    "--past-runs": {
        "action": "store_true",
        "help": "follow up the source's copy_runs instead of the target's ledger",
    },
    "--run-stamp": {
        "type": csv_files.checked_run_stamp,
        "help": "yyyyMMdd_HHmmss in output names (default: now)",
    },
    "--detailed": {"action": "store_true", "help": "write 24 columns instead of 12"},
    "--target": {
        "help": "folder of the instance that holds the copies (default: the source)"
    },
    "--mappings": {
        "help": "a mapping .csv, or a folder of run folders (default: the source's scan_mappings)"
    },
    "--picks": {
        "help": "compare only these targets of each run: positions (1,2) or signed ids (+1001)"
    },
    "--extended": {
        "action": "store_true",
        "help": "the wider layout with four verdicts",
    },
    "--no-stand-in": {
        "action": "store_true",
        "help": "give a scan without a copy no target and no verdict",
    },
    "--mode": {
        "choices": COPY_MODES,
        "default": MAPPED,
        "help": "auto strips the planogram assignment",
    },
    "--captured-at": {
        "type": int,
        "help": "capture time of the copies in epoch seconds (default: now)",
    },
    "--run-id": {
        "type": int,
        "default": 0,
        "help": "a new id copies scans that were copied before",
    },
    "--services": {
        "type": json_file,
        "help": "JSON file with the source and target web service to copy through",
    },
    "--service": {
        "type": json_file,
        "help": "JSON file of the web service that has the images (default: the source)",
    },
    "--progress": {
        "help": "with --service, a folder that lets a further run fetch only what is left"
    },
    "--target-database": {
        "type": json_file,
        "help": "with --services, JSON file of the database that gets the copies",
    },
    "--concurrency": {
        "type": int,
        "default": CONCURRENCY,
        "help": "the most downloads at a time",
    },
    "--retry-wait": {
        "type": float,
        "default": 5.0,
        "help": "seconds before the first retry of a batch",
    },
    "--restart": {"action": "store_true", "help": "ignore the checkpoints"},
    "--no-analysis": {"action": "store_true", "help": "copy without comparing"},
    "--batch-size": {"type": int, "default": BATCH_SIZE, "help": "scans per batch"},
    "--summary": {"help": "where to write the counts per batch as CSV"},
    "--interval": {
        "help": 'keep running at an interval such as "1 minute" (default: stop when caught up)'
    },
    "--output": {"help": "write all rows here as Parquet instead of showing the first"},
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with the given arguments from `_ARGUMENT_SPECS`."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _open(spark: SparkSession, location: str) -> Instance:
    return Instance.open(spark, location, verify=True)


def _open_target(spark: SparkSession, location: str) -> Instance:
    """Open a target instance. Reports may not exist yet, but a missing scans table indicates a mistyped path."""
    verify_tables(spark, location, ["scans"])
    return CopyTarget(spark, location).as_instance()


def _open_copy_target(spark: SparkSession, path: str) -> Instance | Database:
    return (
        Database(**json_file(path))
        if path.endswith(".json")
        else _open_target(spark, path)
    )


def _read_mappings(source: Instance, path: str | None) -> DataFrame:
    if path is None:
        return source.scan_mappings
    reader = (
        csv_files.read_mapping
        if path.rstrip("/").endswith(".csv")
        else csv_files.read_mapping_history
    )
    return reader(source.spark, path)


def _resolve_scan_ids(spark: SparkSession, args: Namespace) -> ScanIds:
    return (
        args.scan_ids
        if args.ids_from is None
        else csv_files.read_source_ids(spark, args.ids_from)
    )


def _build_service_route(settings: dict | None) -> ServiceRoute | None:
    if settings is None:
        return None
    return ServiceRoute(
        **settings
        | {side: WebService(**settings[side]) for side in ("source", "target")}
    )


def _build_image_saver(
    service_config: dict | None, concurrency: int, checkpoint_dir: str | None = None
) -> export.Saver:
    if service_config is None:
        return export.save_images
    return ServiceExport(
        WebService(**service_config), checkpoint_dir, concurrency
    ).save_images


def _resolve_captured_at(args: Namespace) -> int:
    return int(time.time()) if args.captured_at is None else args.captured_at


@_register_command("source")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Validate an instance's tables and count their rows, keys and broken references."""
    instance = _open(spark, args.source)
    integrity.table_census(instance).show(truncate=False)
    integrity.broken_references(instance).show(truncate=False)


@_register_command("source")
def _check_images(spark: SparkSession, args: Namespace) -> None:
    """Verify all image checksums against the index, count images by status, and show the damaged ones."""
    status_df = materialize(
        files.verify_image_checksums(_open(spark, args.source).file_store), "images"
    )
    status_df.groupBy("status").count().orderBy("status").show()
    status_df.filter("status = 'damaged'").orderBy("file_id").show(truncate=False)


@_register_command("database", "snapshot", "--scan-ids", "--ids-from")
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot an instance's database to a directory."""
    snapshot.snapshot_database(
        spark, Database(**args.database), args.snapshot, _resolve_scan_ids(spark, args)
    )


@_register_command("snapshot", "service", "--scan-ids", "--ids-from", "--concurrency")
def _download(spark: SparkSession, args: Namespace) -> None:
    """Download scan images into a snapshot from the instance's web service."""
    download_images(
        spark,
        args.snapshot,
        WebService(**args.service),
        _resolve_scan_ids(spark, args),
        args.concurrency,
    )


@_register_command(
    "database",
    "service",
    "store",
    "day",
    "snapshot",
    "output",
    "--concurrency",
    "--run-stamp",
)
def _snapshot_day(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the scans for one store and day, fetching only the required rows and images."""
    clients = (Database(**args.database), WebService(**args.service))
    settings = (args.snapshot, args.output, args.run_stamp, args.concurrency)
    snapshot.snapshot_store_day(spark, *clients, args.store, args.day, *settings)


@_register_command("source", "--start", "--end", "--store")
def _completed(spark: SparkSession, args: Namespace) -> None:
    """Count the completed scans and show the newest."""
    choose.list_completed_scans(
        _open(spark, args.source), args.start, args.end, args.store
    )


@_register_command("source", "store", "day", "output", "--run-stamp")
def _choose_day(spark: SparkSession, args: Namespace) -> None:
    """Write the scans for one store and day as an initial mapping."""
    choose.choose_store_day(
        _open(spark, args.source), args.store, args.day, args.output, args.run_stamp
    )


@_register_command(
    "source", "output", "--detailed", "--scan-ids", "--ids-from", "--run-stamp"
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the scan report as CSV."""
    writer = (
        report.write_detailed_report if args.detailed else report.write_essential_report
    )
    writer(
        _open(spark, args.source),
        args.output,
        args.run_stamp,
        _resolve_scan_ids(spark, args),
    )


@_register_command("source", "table")
def _store_report(spark: SparkSession, args: Namespace) -> None:
    """Store the scan report as a table that can be refreshed."""
    report.store_report(_open(spark, args.source), args.table)


@_register_command("source", "delivery", "table")
def _refresh_report(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored report for compliance reports that were added to the instance."""
    new_reports = read_parquet(spark, args.delivery, TABLES["compliance_reports"])
    report.refresh_report(_open(spark, args.source), new_reports, args.table)


@_register_command(
    "source",
    "output",
    "--target",
    "--mappings",
    "--picks",
    "--extended",
    "--no-stand-in",
    "--run-stamp",
)
def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare source scans with their copies."""
    source = _open(spark, args.source)
    target = _open_target(spark, args.target) if args.target else source
    mappings = _read_mappings(source, args.mappings)
    selections = (
        None
        if args.picks is None
        else mappings.select("run_id", lit(args.picks).alias("picks")).distinct()
    )
    compare.compare_scans(
        source,
        target,
        mappings,
        args.output,
        args.run_stamp,
        args.extended,
        not args.no_stand_in,
        picking_runs=selections,
    )


@_register_command(
    "source",
    "source_ids",
    "output",
    "--target",
    "--mappings",
    "--of-run",
    "--target-ids",
    "--picks",
    "--run-stamp",
)
def _compare_chosen(spark: SparkSession, args: Namespace) -> None:
    """Compare the given source scans with explicit target IDs, selected targets or all mapped targets."""
    source = _open(spark, args.source)
    target = _open_target(spark, args.target) if args.target else source
    mappings = _read_mappings(source, args.mappings)
    selection = (args.target_ids, args.picks, args.of_run)
    compare.compare_listed(
        source,
        target,
        mappings,
        args.source_ids,
        args.output,
        *selection,
        args.run_stamp,
    )


@_register_command(
    "source",
    "target",
    "store",
    "--mode",
    "--scan-ids",
    "--ids-from",
    "--captured-at",
    "--run-id",
    "--services",
    "--retry-wait",
    "--run-stamp",
)
def _copy(spark: SparkSession, args: Namespace) -> None:
    """Copy scans and their images to a store in the target instance."""
    source = _open(spark, args.source)
    target = CopyTarget(spark, args.target)
    scan_ids = _resolve_scan_ids(spark, args)
    settings = (
        args.store,
        _resolve_captured_at(args),
        args.mode,
        scan_ids,
        args.run_stamp,
        args.run_id,
        args.retry_wait,
    )
    if args.services is None:
        copy.copy_scans(source, target, *settings)
    else:
        copy_through_service(
            source, _build_service_route(args.services), target, *settings
        )


@_register_command("target")
def _progress(spark: SparkSession, args: Namespace) -> None:
    """Show the API calls made so far by web service copy runs, including runs still in progress."""
    progress = calls.call_progress(
        CopyTarget(spark, args.target).call_log().saved_calls()
    )
    progress.orderBy(desc("last_call_at")).show(100, truncate=200)


@_register_command("target", "copies", "--run-stamp")
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Find unacknowledged or duplicate scans created by web service copy runs."""
    reconcile_copies(
        CopyTarget(spark, args.target),
        _open_copy_target(spark, args.copies),
        args.run_stamp,
    )


@_register_command(
    "source", "target", "--restart", "--services", "--retry-wait", "--run-stamp"
)
def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume copy runs from their checkpoints."""
    source = _open(spark, args.source)
    target = CopyTarget(spark, args.target)
    settings = (
        args.restart,
        args.run_stamp,
        args.retry_wait,
        _build_service_route(args.services),
    )
    resume.resume_runs(source.copy_runs, source, target, *settings)


@_register_command(
    "source",
    "target",
    "--past-runs",
    "--mappings",
    "--services",
    "--retry-wait",
    "--run-stamp",
)
def _follow_up(spark: SparkSession, args: Namespace) -> None:
    """Retry the scans that earlier copy runs left unfinished."""
    source = _open(spark, args.source)
    target = CopyTarget(spark, args.target)
    ledger = target.table("copy_ledger").read()
    settings = (target, args.run_stamp, args.retry_wait)
    if args.past_runs:
        mappings = _read_mappings(source, args.mappings)
        follow_up.follow_up_runs(
            source.copy_runs,
            mappings,
            source,
            *settings,
            _build_service_route(args.services),
        )
    elif args.services is None:
        follow_up.follow_up_ledger(ledger, source, *settings)
    else:
        for run in sorted(ledger.select(*RUN_KEY).distinct().collect()):
            run_ledger = ledger.filter(
                struct(*RUN_KEY)
                == struct(*(lit(run[key]).alias(key) for key in RUN_KEY))
            )
            follow_up_through_service(
                run_ledger, source, _build_service_route(args.services), *settings
            )


@_register_command(
    *("source", "store", "day", "target", "target_store", "output"),
    *("--mode", "--captured-at", "--services", "--retry-wait", "--run-stamp"),
)
def _run_day(spark: SparkSession, args: Namespace) -> None:
    """Copy, export and report on the scans for one store and day."""
    source = _open(spark, args.source)
    target = CopyTarget(spark, args.target)
    settings = (
        _resolve_captured_at(args),
        args.output,
        args.mode,
        args.run_stamp,
        args.retry_wait,
        _build_service_route(args.services),
    )
    run_store_day(source, args.store, args.day, target, args.target_store, *settings)


@_register_command("source", "output", "quarantine")
def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Write images referenced by scans to a new file store, and orphaned images to a quarantine directory."""
    sweep_images(_open(spark, args.source), args.output, args.quarantine)


@_register_command(
    "source",
    "target",
    "output",
    "--no-analysis",
    "--services",
    "--target-database",
    "--retry-wait",
    "--run-stamp",
)
def _workflow(spark: SparkSession, args: Namespace) -> None:
    """Validate, copy and compare all requests in the source's copy_runs."""
    source = _open(spark, args.source)
    target = CopyTarget(spark, args.target)
    run_analysis = not args.no_analysis
    database = (
        None if args.target_database is None else Database(**args.target_database)
    )
    settings = (
        run_analysis,
        args.run_stamp,
        args.retry_wait,
        _build_service_route(args.services),
        database,
    )
    workflow.copy_and_compare(source.copy_runs, source, target, args.output, *settings)


@_register_command("source", "copies", "run_folder", "--run-stamp")
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Rerun the scan comparison for an earlier workflow, without copying."""
    target = _open_copy_target(spark, args.copies)
    workflow.analyse_run_folder(
        _open(spark, args.source), target, args.run_folder, args.run_stamp
    )


@_register_command("delivery", "table", "output", "--run-stamp")
def _merge_mappings(spark: SparkSession, args: Namespace) -> None:
    """Upsert mappings into the table of each scan's latest copy, and export the table as CSV."""
    master_mapping.merge_mappings(
        read_parquet(spark, args.delivery, TABLES["scan_mappings"]), args.table
    )
    master_mapping.write_master_mapping(spark, args.table, args.output, args.run_stamp)


@_register_command(
    *("source", "output", "--scan-ids", "--ids-from", "--batch-size", "--summary"),
    *("--service", "--progress", "--concurrency"),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export scan images with descriptive filenames."""
    source = _open(spark, args.source)
    saver = _build_image_saver(args.service, args.concurrency, args.progress)
    export.export_images(
        source,
        args.output,
        args.batch_size,
        _resolve_scan_ids(spark, args),
        args.summary,
        saver,
    )


@_register_command(
    "arrivals",
    "source",
    "target",
    "progress",
    "--interval",
    "--services",
    "--retry-wait",
)
def _stream_copies(spark: SparkSession, args: Namespace) -> None:
    """Copy scans as requests arrive."""
    runs = read_stream(spark, args.arrivals, "copy_runs")
    target = CopyTarget(spark, args.target)
    source = _open(spark, args.source)
    settings = (args.interval, args.retry_wait, _build_service_route(args.services))
    copies.process_copy_requests(
        runs, source, target, args.progress, *settings
    ).awaitTermination()


@_register_command(
    "arrivals",
    "source",
    "output",
    "table",
    "progress",
    "--interval",
    "--service",
    "--concurrency",
)
def _stream_export(spark: SparkSession, args: Namespace) -> None:
    """Export images as scans arrive."""
    scans = read_stream(spark, args.arrivals, "scans")
    source = _open(spark, args.source)
    settings = (
        args.progress,
        args.interval,
        _build_image_saver(args.service, args.concurrency),
    )
    exports.export_on_arrival(
        scans, source, args.output, args.table, *settings
    ).awaitTermination()


@_register_command("arrivals", "source", "target", "table", "progress", "--interval")
def _stream_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Evaluate copies as mapping records arrive."""
    mappings = read_stream(spark, args.arrivals, "scan_mappings")
    source = _open(spark, args.source)
    target = _open_target(spark, args.target)
    copies.track_copy_verdicts(
        mappings, source, target, args.table, args.progress, args.interval
    ).awaitTermination()


@_register_command(
    "arrivals", "report_arrivals", "source", "table", "progress", "--interval"
)
def _stream_readiness(spark: SparkSession, args: Namespace) -> None:
    """Track which incoming scans have compliance reports."""
    scans = read_stream(spark, args.arrivals, "scans")
    source = _open(spark, args.source)
    reports = read_stream(spark, args.report_arrivals, "compliance_reports")
    readiness.track_readiness(
        scans, reports, source, args.table, args.progress, args.interval
    ).awaitTermination()


@_register_command("arrivals", "table", "progress", "--interval")
def _stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Count incoming scans per store and day."""
    scans = read_stream(spark, args.arrivals, "scans")
    aggregates.track_daily_counts(
        scans, args.table, args.progress, args.interval
    ).awaitTermination()


@_register_command("arrivals", "table", "progress", "--interval")
def _stream_logs(spark: SparkSession, args: Namespace) -> None:
    """Track the latest majority log for each store planogram as logs arrive."""
    logs = read_stream(spark, args.arrivals, "majority_logs")
    aggregates.track_latest_logs(
        logs, args.table, args.progress, args.interval
    ).awaitTermination()


@_register_command("name", "source", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result_df = catalogue()[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(prog="shelfscan", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
    args = parser.parse_args(argv)
    if getattr(args, "ids_from", None) and args.scan_ids:
        parser.error("give either --scan-ids or --ids-from")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (SchemaError, RouteError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
