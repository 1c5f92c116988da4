"""Side-by-side comparison of source scans and their copies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, explode, expr, when

from shelfscan.functions import verdicts
from shelfscan.operators import facts, logs
from shelfscan.operators.joins import skew_join, with_flag
from shelfscan.operators.mappings import PAIR_COLUMNS
from shelfscan.operators.ranking import first_per_group
from shelfscan.operators.reports import LAYOUT_COUNTS, METRIC_COLUMNS, SECTION_COLUMNS
from shelfscan.operators.selection import select_scans
from shelfscan.session import run_concurrently
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize

SIDES = ("source", "target")
COMPARED_COLUMNS = (
    "scan_id",
    *SECTION_COLUMNS,
    "is_additional_section",
    *METRIC_COLUMNS,
)
ROW_ORDER = ("compliance_report_id", "realogram_bay_id", *facts.DAILY_PERCENTAGES)
VERDICT_INPUTS = (
    "scan_id",
    "planogram_name",
    "section_name",
    "is_additional_section",
    "pre_pog_percentage",
)


def side_column_names(columns: Sequence[str]) -> list[str]:
    """Return `source_<column>` and `target_<column>` for each column, in order."""
    return [f"{side}_{column}" for column in columns for side in SIDES]


def build_sides(
    pairs: DataFrame,
    source: Instance,
    target: Instance,
    build_fn: Callable[[Instance], DataFrame],
) -> list[DataFrame]:
    """Materialize `build_fn(instance)` for the paired scans of the source and of the target.

    If source and target are the same instance, its tables are read once and the result is reused for both sides.
    """

    def materialize_side(instance: Instance, *sides: str) -> DataFrame:
        scan_ids = pairs.select(
            explode(array(*(f"{side}_scan_id" for side in sides))).alias("id")
        )
        return materialize(build_fn(select_scans(instance, scan_ids)), "side")

    if source is target:
        return [materialize_side(source, *SIDES)] * 2
    return run_concurrently(
        source.spark,
        partial(materialize_side, source, "source"),
        partial(materialize_side, target, "target"),
    )


def join_sides(
    pairs: DataFrame, source_df: DataFrame, target_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join pairs to their source and target rows, prefixing the columns with `source_` and `target_`.

    Pairs without source rows are dropped. Pairs without target rows are dropped unless `how` is "left".
    """
    for side, df, join_type in zip(SIDES, (source_df, target_df), ("inner", how)):
        pairs = skew_join(
            pairs,
            df.toDF(*(f"{side}_{column}" for column in df.columns)),
            f"{side}_scan_id",
            join_type,
        )
    return pairs


def build_and_join_sides(
    pairs: DataFrame,
    source: Instance,
    target: Instance,
    build_fn: Callable[[Instance], DataFrame],
) -> DataFrame:
    """Join each pair of existing scans to both sides' `build_fn` output, which must have a `scan_id` column."""
    return join_sides(pairs, *build_sides(pairs, source, target, build_fn))


def first_rows(details: DataFrame) -> DataFrame:
    """Deduplicate `detailed_facts` to one row per scan, keeping the lowest report id, bay id and percentages."""
    return first_per_group(
        details, ["scan_id"], [asc_nulls_last(column) for column in ROW_ORDER]
    )


def first_sections(instance: Instance) -> DataFrame:
    """Return the report and planogram name of each scan's first row, without computing its other rows."""
    return facts.with_planogram(facts.scan_first_reports(instance), instance)


def first_figures(instance: Instance) -> DataFrame:
    """Extend `first_sections` with the remaining verdict inputs: daily percentages and the additional-section flag."""
    flagged = facts.with_section_flag(first_sections(instance), instance)
    return facts.with_daily(flagged, instance, lowest_only=True)


def verdict_inputs(instance: Instance) -> DataFrame:
    """Select the `VERDICT_INPUTS` columns from `first_figures`."""
    return first_figures(instance).selectExpr(*VERDICT_INPUTS)


def with_matched(mapping: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the mapping's pairs with a `matched` flag that is true if the target scan is in `target_df`."""
    return with_flag(
        mapping.select(*PAIR_COLUMNS),
        "matched",
        target_df.selectExpr("scan_id AS target_scan_id"),
    )


def with_fallback_target(pairs: DataFrame) -> DataFrame:
    """Assign each unmatched pair the lowest `matched` target id of its run. Runs with no match are dropped."""
    fallback_targets = (
        pairs.groupBy("run_id")
        .agg(expr("min(if(matched, target_scan_id, NULL)) AS stand_in"))
        .dropna()
    )
    return skew_join(pairs, fallback_targets, "run_id", "inner").selectExpr(
        "run_id",
        "source_scan_id",
        "if(matched, target_scan_id, stand_in) AS target_scan_id",
        "matched",
    )


def pair_selected_scans(
    sources: DataFrame, targets: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Pair each run's selected source scans with its selected target scans using the mapping.

    A source whose copy is not selected is not `matched` and falls back to the run's lowest target id.
    """
    mapped_pairs = skew_join(
        mapping.select(*PAIR_COLUMNS),
        targets,
        ["run_id", "target_scan_id"],
        "left_semi",
    )
    fallback_targets = targets.groupBy("run_id").agg(
        F.min("target_scan_id").alias("stand_in")
    )
    return skew_join(
        sources.join(mapped_pairs, ["run_id", "source_scan_id"], "left"),
        fallback_targets,
        "run_id",
        "inner",
    ).selectExpr(
        "run_id",
        "source_scan_id",
        "coalesce(target_scan_id, stand_in) AS target_scan_id",
        "target_scan_id IS NOT NULL AS matched",
    )


def compare(
    pairs: DataFrame,
    source_details: DataFrame,
    target_details: DataFrame,
    extended: bool = False,
) -> DataFrame:
    """Join every report row of each paired source scan to the first row of its target and add a verdict.

    The details are each side's `detailed_facts`. A pair that is not `matched` has either a fallback target or
    nulls for the target columns and the verdict. `extended` also includes the planogram and realogram counts,
    and uses the four-way verdict.
    """
    columns = COMPARED_COLUMNS + LAYOUT_COUNTS if extended else COMPARED_COLUMNS
    targets = first_rows(target_details).selectExpr(
        *columns, "map_by_value", "true AS exists"
    )
    joined = join_sides(pairs, source_details.selectExpr(*columns), targets, "left")
    verdict = verdicts.four_way_verdict() if extended else verdicts.five_way_verdict()
    return joined.withColumn("comment", when(col("target_exists"), verdict)).selectExpr(
        "run_id",
        *side_column_names(columns),
        "comment",
        "target_map_by_value AS mav2_map_by",
        "matched",
    )


def with_highlight(df: DataFrame) -> DataFrame:
    """Add `colour` and `colour_hex` based on each row's `comment`."""
    return df.withColumns(verdicts.highlight_columns(col("comment")))


def verdict_summary(comparison: DataFrame) -> DataFrame:
    """Summarise each run by verdict: row, scan and fallback row counts, share of the run's rows, and colour."""
    counts = comparison.groupBy("run_id", "comment").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT source_scan_id) AS scan_count"),
        expr("count_if(NOT matched) AS fallback_rows"),
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("run_id"))
    return with_highlight(counts).select(
        "run_id",
        "comment",
        "colour",
        "colour_hex",
        "row_count",
        "scan_count",
        "fallback_rows",
        share.alias("share"),
    )


def with_verdict(
    pairs: DataFrame, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Add the five-way verdict as `comment`. Both sides must have the `VERDICT_INPUTS` columns."""
    joined = join_sides(pairs, source_df, target_df)
    return joined.select(*pairs.columns, verdicts.five_way_verdict().alias("comment"))


def row_verdicts(mapping: DataFrame, source: Instance, target: Instance) -> DataFrame:
    """Return the ids, `matched` and `comment` that `compare` would produce, using only the joins the verdict needs."""

    def build_verdict_inputs(instance: Instance) -> DataFrame:
        return (
            facts.scan_bay_reports(instance)
            .transform(facts.with_section_flag, instance)
            .transform(facts.with_daily, instance)
            .transform(facts.with_planogram, instance)
            .selectExpr(*dict.fromkeys(VERDICT_INPUTS + ROW_ORDER))
        )

    mapping = materialize(mapping, "mapping")
    source_df, target_df = build_sides(mapping, source, target, build_verdict_inputs)
    return with_verdict(
        with_fallback_target(with_matched(mapping, target_df)),
        source_df,
        first_rows(target_df),
    )


def pair_verdicts(pairs: DataFrame, source: Instance, target: Instance) -> DataFrame:
    """Return one verdict per pair of existing scans, with each side's first report and the target's mapping method."""

    def build_scan_metrics(instance: Instance) -> DataFrame:
        metrics = logs.with_map_by(
            first_figures(instance), logs.newest_methods(instance.majority_logs)
        )
        return metrics.selectExpr(
            *VERDICT_INPUTS,
            "compliance_report_id AS report_id",
            "map_by_value AS map_by",
        )

    joined = build_and_join_sides(pairs, source, target, build_scan_metrics).withColumn(
        "comment", verdicts.five_way_verdict()
    )
    return joined.select(
        *PAIR_COLUMNS,
        *side_column_names(["report_id", "planogram_name"]),
        "target_map_by",
        "comment",
    )
