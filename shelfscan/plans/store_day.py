"""Job that copies, exports and reports on scans selected by store and day instead of by manually entered IDs."""

from __future__ import annotations

import posixpath
from datetime import date
from functools import partial

from pyspark.sql.functions import col, count, count_if

from shelfscan.functions.payloads import MAPPED
from shelfscan.plans.choose import choose_store_day
from shelfscan.plans.copy import copy_scans
from shelfscan.plans.export import export_images
from shelfscan.plans.remote_copy import ServiceRoute, copy_through_service
from shelfscan.plans.remote_export import ServiceExport
from shelfscan.plans.report import write_detailed_report
from shelfscan.plans.result import JobResult
from shelfscan.session import run_concurrently
from shelfscan.sources.csv_files import checked_run_stamp, csv_path, read_source_ids
from shelfscan.sources.instance import Instance
from shelfscan.sources.target import CopyTarget


def run_store_day(
    source: Instance,
    store_id: int,
    day: date | str,
    target: CopyTarget,
    target_store_id: int,
    captured_at: int,
    folder: str,
    copy_mode: str = MAPPED,
    run_stamp: str | None = None,
    retry_wait: float = 0.0,
    route: ServiceRoute | None = None,
) -> JobResult:
    """Write the day's initial mapping to `folder`, then copy, export and report on exactly the scans it lists.

    The result has one row per scan with its copy outcome, written and failed image counts, and detailed report row
    count. Rerunning does not create duplicate copies. If `route` is given, the copy and export use its services: the
    source does not need to contain images, and the target folder stores only the progress state of both steps.
    """
    run_stamp = checked_run_stamp(run_stamp)
    selection_result = choose_store_day(source, store_id, day, folder, run_stamp)
    scan_ids = read_source_ids(source.spark, selection_result.outputs["mapping"])
    images_folder = posixpath.join(folder, "images")
    summary_path = csv_path(folder, "export_summary", run_stamp)
    copy_args = (target, target_store_id, captured_at, copy_mode, scan_ids, run_stamp)
    run_export = partial(
        export_images,
        source,
        images_folder,
        scan_ids=scan_ids,
        summary_path=summary_path,
    )
    run_report = partial(write_detailed_report, source, folder, run_stamp, scan_ids)
    if route is None:
        run_copy = partial(copy_scans, source, *copy_args, retry_wait=retry_wait)
        copy_result, export_result, report_result = run_concurrently(
            source.spark, run_copy, run_export, run_report
        )
    else:
        # Running the copy and export in parallel would issue twice as many concurrent calls as the route allows.
        copy_result = copy_through_service(
            source, route, *copy_args, retry_wait=retry_wait
        )
        limits = (route.concurrency, route.files_per_wave, route.files_per_save)
        save_images = ServiceExport(route.source, target.location, *limits).save_images
        export_result, report_result = run_concurrently(
            source.spark, partial(run_export, saver=save_images), run_report
        )

    scan_id_col = col("scan_id").alias("source_scan_id")
    is_written = col("status") == "written"
    image_counts_df = export_result.rows.groupBy(scan_id_col).agg(
        count_if(is_written).alias("images_written"),
        count_if(~is_written).alias("images_failed"),
    )
    report_counts_df = report_result.rows.groupBy(scan_id_col).agg(
        count("*").alias("report_rows")
    )
    copies_df = copy_result.rows.select(
        "source_scan_id",
        "batch",
        "status",
        "reason",
        "target_scan_id",
        "source_file_ids",
    )
    result_df = selection_result.rows.select("source_scan_id", "position")
    for step_df in (copies_df, image_counts_df, report_counts_df):
        result_df = result_df.join(step_df, "source_scan_id", "left")
    outputs = {
        "initial mapping": selection_result.outputs["mapping"],
        **copy_result.outputs,
        **export_result.outputs,
        **report_result.outputs,
    }
    return JobResult(
        result_df.fillna(0, ["images_written", "images_failed", "report_rows"]),
        copy_result.totals,
        outputs,
    )
