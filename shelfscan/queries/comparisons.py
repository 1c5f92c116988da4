"""Queries that compare source scans with the copies created by past runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscan.models.planogram_risk import build_training_examples, train_risk_model
from shelfscan.operators import audits, comparison, recognition
from shelfscan.operators.mappings import current_mapping, mapped_pairs
from shelfscan.plans import compare
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize, scratch_path


def _open(spark: SparkSession, location: str) -> tuple[Instance, DataFrame]:
    instance = Instance.open(spark, location)
    return instance, materialize(mapped_pairs(instance.scan_mappings), "pairs")


def compare_scans(spark: SparkSession, location: str) -> DataFrame:
    """Compare each source scan with its copy, assign each row one of five verdicts and write the reports."""
    instance = Instance.open(spark, location)
    return compare.compare_scans(
        instance, instance, instance.scan_mappings, scratch_path(spark, "results")
    ).rows


def compare_scans_extended(spark: SparkSession, location: str) -> DataFrame:
    """Compare scans using the extended layout, which adds planogram and realogram counts and has four verdicts."""
    instance = Instance.open(spark, location)
    folder = scratch_path(spark, "results")
    return compare.compare_scans(
        instance, instance, instance.scan_mappings, folder, extended=True
    ).rows


def compare_picked_targets(spark: SparkSession, location: str) -> DataFrame:
    """Compare only the copies selected by each run's picks. Copies that no longer exist get no verdict."""
    instance = Instance.open(spark, location)
    folder = scratch_path(spark, "results")
    mappings_df = instance.scan_mappings
    runs_df = instance.copy_runs
    return compare.compare_scans(
        instance, instance, mappings_df, folder, stand_in=False, picking_runs=runs_df
    ).rows


def compare_chosen_scans(spark: SparkSession, location: str) -> DataFrame:
    """Compare each request's source scans with its selected targets."""
    instance = Instance.open(spark, location)
    folder = scratch_path(spark, "results")
    return compare.compare_requests(
        instance, instance, instance.scan_mappings, instance.copy_runs, folder
    ).rows


def run_verdict_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate comparison results by run and verdict, including each verdict's colour."""
    instance = Instance.open(spark, location)
    verdicts_df = comparison.row_verdicts(
        current_mapping(instance.scan_mappings), instance, instance
    )
    return comparison.verdict_summary(verdicts_df)


def pair_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return one verdict per mapped pair, without fallback matches or duplicate rows for bays and sections."""
    instance, pairs_df = _open(spark, location)
    return comparison.pair_verdicts(pairs_df, instance, instance)


def mapping_accuracy_by_method(spark: SparkSession, location: str) -> DataFrame:
    """Compute the target's planogram and section accuracy by copy mode and mapping method."""
    instance, pairs_df = _open(spark, location)
    return recognition.accuracy_by_method(
        pairs_df, instance.copy_runs, instance, instance
    )


def planogram_confusions(spark: SparkSession, location: str) -> DataFrame:
    """Count how often the target misclassifies each planogram as another."""
    instance, pairs_df = _open(spark, location)
    return recognition.planogram_confusions(pairs_df, instance, instance)


def planogram_confusion_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group planograms that are confused with one another, directly or transitively, into connected components."""
    instance, pairs_df = _open(spark, location)
    return recognition.confusion_groups(pairs_df, instance, instance)


def pair_section_differences(spark: SparkSession, location: str) -> DataFrame:
    """Compare all sections of a scan with all sections of its copy."""
    instance, pairs_df = _open(spark, location)
    return recognition.section_differences(pairs_df, instance, instance)


def pair_metric_drift(spark: SparkSession, location: str) -> DataFrame:
    """Measure metric drift per run between source scans and copies with the same section."""
    instance, pairs_df = _open(spark, location)
    return recognition.metric_drift(pairs_df, instance, instance)


def verdict_regressions(spark: SparkSession, location: str) -> DataFrame:
    """Detect mapping regressions and fixes for scans that were copied multiple times."""
    instance, pairs_df = _open(spark, location)
    return recognition.verdict_changes(pairs_df, instance.copy_runs, instance, instance)


def copy_payload_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check that each copy has its source's request payload, transformed according to the copy mode."""
    instance, pairs_df = _open(spark, location)
    return audits.audit_payloads(pairs_df, instance.copy_runs, instance, instance)


def copy_image_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check that each copy's images are byte-identical to its source's."""
    instance, pairs_df = _open(spark, location)
    return audits.audit_images(pairs_df, instance, instance)


def unrecorded_copies(spark: SparkSession, location: str) -> DataFrame:
    """Find copies missing from all mapping files and infer their source from the image content."""
    instance = Instance.open(spark, location)
    return audits.find_unrecorded_copies(instance, instance.scan_mappings)


def copy_lineage(spark: SparkSession, location: str) -> DataFrame:
    """Trace each copy's lineage through any intermediate copies back to the original scan."""
    return audits.trace_copy_lineage(
        mapped_pairs(Instance.open(spark, location).scan_mappings)
    )


def wrong_planogram_risk(
    spark: SparkSession, location: str, holdout_start: date = date(2025, 9, 1)
) -> DataFrame:
    """Train a model to predict the probability that a copy gets the wrong planogram, and score every past pair."""
    instance, pairs_df = _open(spark, location)
    examples_df = build_training_examples(
        pairs_df, instance.copy_runs, instance, instance
    )
    return train_risk_model(
        examples_df, holdout_start, scratch_path(spark, "risk_model")
    )
