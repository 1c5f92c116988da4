"""Shelf recognition metrics for scans copied to the target. `pairs` holds the mapped pairs from past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr, when

from shelfscan.functions import verdicts
from shelfscan.operators import facts, logs
from shelfscan.operators.comparison import (
    build_sides,
    first_sections,
    with_verdict,
    build_and_join_sides,
    verdict_inputs,
)
from shelfscan.operators.graphs import connected_components
from shelfscan.operators.joins import skew_join
from shelfscan.operators.overlap import set_overlap
from shelfscan.operators.ranking import with_ordinal, with_previous
from shelfscan.operators.reports import METRIC_COLUMNS
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize

_PLANOGRAM_NAME_COLUMNS = ("source_planogram_name", "target_planogram_name")
_NAME_MISMATCH_CONDITION = "source_planogram_name != target_planogram_name"


def accuracy_by_method(
    pairs: DataFrame, runs: DataFrame, source: Instance, target: Instance
) -> DataFrame:
    """Compute how often the target matches the source's planogram and section, per copy mode and mapping method.

    Sources without a planogram name are excluded because they provide no ground truth.
    """

    def get_sections(instance: Instance) -> DataFrame:
        sections = logs.with_map_by(
            first_sections(instance), logs.newest_methods(instance.majority_logs)
        )
        return sections.select(
            "scan_id", "planogram_name", "section_name", "map_by_value"
        )

    labelled_pairs = build_and_join_sides(pairs, source, target, get_sections).filter(
        "source_planogram_name != ''"
    )
    pairs_with_mode = labelled_pairs.join(
        runs.select("run_id", "copy_mode"), "run_id", "left"
    )
    error = verdicts.mapping_error()
    return pairs_with_mode.groupBy(
        "copy_mode", col("target_map_by_value").alias("map_by")
    ).agg(
        count("*").alias("pair_count"),
        count_if(error == verdicts.WRONG_PLANOGRAM).alias("wrong_planogram"),
        count_if(error == verdicts.WRONG_SECTION).alias("wrong_section"),
        (count_if(error.isNull()) / count("*")).alias("accuracy"),
    )


def _name_pair_counts(
    pairs: DataFrame, source: Instance, target: Instance
) -> DataFrame:
    """Count pairs and runs for each combination of source and target planogram name, including matching names."""

    def get_planogram_names(instance: Instance) -> DataFrame:
        return (
            first_sections(instance)
            .filter("planogram_name != ''")
            .select("scan_id", "planogram_name")
        )

    by_name_pair = build_and_join_sides(
        pairs, source, target, get_planogram_names
    ).groupBy(*_PLANOGRAM_NAME_COLUMNS)
    counts = by_name_pair.agg(
        count("*").alias("pair_count"), count_distinct("run_id").alias("run_count")
    )
    return materialize(counts, "name_pairs")


def planogram_confusions(
    pairs: DataFrame, source: Instance, target: Instance
) -> DataFrame:
    """Rank the target's misclassifications of each source planogram by descending frequency."""
    counts = _name_pair_counts(pairs, source, target)
    totals = counts.groupBy("source_planogram_name").agg(
        F.sum("pair_count").alias("source_total")
    )
    ranked = with_ordinal(
        counts.filter(_NAME_MISMATCH_CONDITION),
        "position",
        [desc("pair_count"), "target_planogram_name"],
        within=["source_planogram_name"],
    )
    return skew_join(ranked, totals, "source_planogram_name", "inner").selectExpr(
        *_PLANOGRAM_NAME_COLUMNS,
        "pair_count",
        "run_count",
        "source_total",
        "pair_count / source_total AS share",
        "position",
    )


def confusion_groups(pairs: DataFrame, source: Instance, target: Instance) -> DataFrame:
    """Group planograms into connected components of the confusion graph, each labelled by the name that sorts first."""
    confusions = _name_pair_counts(pairs, source, target).filter(
        _NAME_MISMATCH_CONDITION
    )
    members = connected_components(confusions.select(*_PLANOGRAM_NAME_COLUMNS)).toDF(
        "planogram_name", "group_name"
    )
    error_counts = confusions.groupBy(
        col("source_planogram_name").alias("planogram_name")
    ).agg(F.sum("pair_count").alias("mistaken"))
    groups = (
        members.join(error_counts, "planogram_name", "left")
        .groupBy("group_name")
        .agg(
            count("*").alias("group_size"), F.sum("mistaken").alias("group_confusions")
        )
    )
    return skew_join(members, groups, "group_name", "inner").select(
        "planogram_name", *groups.columns
    )


def section_differences(
    pairs: DataFrame, source: Instance, target: Instance
) -> DataFrame:
    """Compute the Jaccard similarity of the (planogram name, section name) sets for each pair of existing scans."""

    def get_sections(instance: Instance) -> DataFrame:
        return facts.with_planogram(facts.scan_reports(instance), instance).selectExpr(
            "scan_id",
            "CASE WHEN planogram_name != '' AND section_name != '' THEN struct(planogram_name, section_name) END item",
        )

    counts = set_overlap(pairs, *build_sides(pairs, source, target, get_sections))
    return counts.selectExpr(
        "*", "try_divide(shared, shared + only_source + only_target) AS overlap"
    )


def metric_drift(pairs: DataFrame, source: Instance, target: Instance) -> DataFrame:
    """Compute source-to-target drift per run and metric, for pairs whose scans show the same section."""

    def get_metrics(instance: Instance) -> DataFrame:
        sections = facts.with_rates(
            facts.with_daily(first_sections(instance), instance, lowest_only=True)
        )
        return sections.select(
            "scan_id", "planogram_name", "section_name", *METRIC_COLUMNS
        )

    matching_pairs = build_and_join_sides(pairs, source, target, get_metrics).filter(
        verdicts.mapping_error().isNull()
    )
    stack_args = ", ".join(
        f"'{name}', double(source_{name}), double(target_{name})"
        for name in METRIC_COLUMNS
    )
    unpivoted = matching_pairs.selectExpr(
        "run_id",
        f"stack({len(METRIC_COLUMNS)}, {stack_args}) AS (metric, source, target)",
    ).dropna()
    return unpivoted.groupBy("run_id", "metric").agg(
        expr("count(*) AS pair_count"),
        expr("avg(source) AS source_mean"),
        expr("avg(target) AS target_mean"),
        expr("avg(abs(target - source)) AS mean_abs_change"),
        expr("count_if(target > source) AS higher"),
        expr("count_if(target < source) AS lower"),
    )


def verdict_changes(
    pairs: DataFrame, runs: DataFrame, source: Instance, target: Instance
) -> DataFrame:
    """Label each copy `regressed`, `fixed`, `same` or `changed` relative to the scan's previous copy in the same mode."""
    pairs_with_runs = pairs.join(
        runs.select("run_id", "started_at", "copy_mode").dropna(subset="copy_mode"),
        "run_id",
    )
    history = materialize(
        with_verdict(
            pairs_with_runs, *build_sides(pairs, source, target, verdict_inputs)
        ),
        "verdicts",
    )
    transitions = with_previous(
        history,
        ["run_id", "comment"],
        ["started_at", "run_id"],
        ["source_scan_id", "copy_mode"],
    )
    previous = col("previous_comment")
    current = col("comment")
    was_error = verdicts.is_mapping_error(previous)
    is_error = verdicts.is_mapping_error(current)
    change = (
        when(is_error & ~was_error, "regressed")
        .when(was_error & ~is_error, "fixed")
        .when(previous == current, "same")
        .otherwise("changed")
    )
    return transitions.select(
        "run_id",
        "source_scan_id",
        "copy_mode",
        "previous_run_id",
        previous,
        current,
        change.alias("change"),
    )
