"""Queries for copy requests and the outcomes of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import calls, checkpoints, copying, mappings, requests
from shelfscan.plans.workflow import check_requests
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize, scratch_path


def _get_requested_scans(instance: Instance) -> DataFrame:
    return requests.requested_scans(instance.copy_runs, instance.scans)


def scan_id_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Parse the manually entered ID lists into rows and flag invalid tokens."""
    return requests.parse_id_tokens(Instance.open(spark, location).copy_runs)


def copy_request_validation(spark: SparkSession, location: str) -> DataFrame:
    """Validate each request's IDs, store and mode, and write rejected requests to a CSV."""
    instance = Instance.open(spark, location)
    return check_requests(
        instance.copy_runs, instance, scratch_path(spark, "results")
    ).rows


def requested_scans(spark: SparkSession, location: str) -> DataFrame:
    """Resolve accepted requests to existing scans, in batches of ten within each run."""
    requested_df = _get_requested_scans(Instance.open(spark, location))
    return requested_df.select(
        "run_id", "scan_id", "ordinal", "batch", "batch_count", "store_id", "created_at"
    )


def copy_preview(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run each request and return the number of scans it would create and their size in bytes."""
    instance = Instance.open(spark, location)
    return copying.copy_preview(
        copying.work_for_requests(_get_requested_scans(instance)), instance
    )


def checkpoint_progress(spark: SparkSession, location: str) -> DataFrame:
    """Report each interrupted run's progress to help decide whether to resume or restart it."""
    instance = Instance.open(spark, location)
    interrupted_df = instance.copy_runs.filter("checkpoint_json IS NOT NULL")
    work_items_df = copying.work_for_requests(
        requests.requested_scans(interrupted_df, instance.scans)
    )
    return checkpoints.checkpoint_progress(
        work_items_df,
        materialize(checkpoints.read_checkpoints(interrupted_df), "checkpoints"),
    )


def pending_scans(spark: SparkSession, location: str) -> DataFrame:
    """List the requested scans that each run has not yet copied, as input for a follow-up run."""
    instance = Instance.open(spark, location)
    return mappings.pending_scans(
        _get_requested_scans(instance), mappings.mapped_pairs(instance.scan_mappings)
    )


def batch_quality_gates(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate each batch attempt against the quality gates for the fetch, store and create stages."""
    return calls.quality_gates(
        calls.logged_calls(Instance.open(spark, location).copy_runs)
    )


def retry_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Classify failed scan creations by whether they have retries remaining."""
    return calls.retry_candidates(
        calls.logged_calls(Instance.open(spark, location).copy_runs)
    )


def transfer_errors(spark: SparkSession, location: str) -> DataFrame:
    """Summarize run errors by day and stage, including how often a retry succeeded."""
    return calls.transfer_errors(
        calls.logged_calls(Instance.open(spark, location).copy_runs)
    )


def copy_run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count the created, failed and skipped scans of past runs, per batch and per run."""
    instance = Instance.open(spark, location)
    runs_df = instance.copy_runs
    return calls.run_summary(
        requests.accepted_runs(runs_df),
        _get_requested_scans(instance),
        calls.logged_calls(runs_df),
    )


def mapping_current(spark: SparkSession, location: str) -> DataFrame:
    """Look up each source scan's target in its run's current mapping file, or mark the scan as pending."""
    return mappings.current_mapping(Instance.open(spark, location).scan_mappings)


def mapping_file_history(spark: SparkSession, location: str) -> DataFrame:
    """List each run's mapping files with their mapped, pending and blank line counts, and flag the current file."""
    return mappings.file_history(Instance.open(spark, location).scan_mappings)


def mapping_pick_targets(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each run's picks (positions or target IDs) against its current mapping file."""
    instance = Instance.open(spark, location)
    return mappings.resolve_picks(instance.copy_runs, instance.scan_mappings)


def mapping_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs with an unknown scan, a scan mapped to itself, or a target mapped from multiple sources."""
    instance = Instance.open(spark, location)
    return mappings.mapping_conflicts(
        mappings.mapped_pairs(instance.scan_mappings), instance.scans, instance.scans
    )
