"""Scan reports. The grain is scan, bay, compliance report and daily record, so output may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, lit

from shelfscan.operators import facts, logs
from shelfscan.operators.joins import skew_join, null_safe_skew_join, with_flag
from shelfscan.operators.sizes import fits_broadcast
from shelfscan.session import run_concurrently
from shelfscan.sources.instance import Instance

SECTION_COLUMNS = ("store_planogram_id", "planogram_name", "section_id", "section_name")
LAYOUT_COUNTS = (
    "planogram_unique_count",
    "planogram_all_count",
    "realogram_unique_count",
    "realogram_all_count",
)
LOG_COLUMNS = (
    "majority_v2_id",
    "majority_store_planogram_id",
    "majority_created_at",
    "majority_data",
    "map_by_value",
)
METRIC_COLUMNS = (*facts.DAILY_PERCENTAGES, *facts.SHELF_COUNTS)

ESSENTIAL_COLUMNS = (
    "scan_id",
    "store_name",
    "category_id",
    "category_name",
    *SECTION_COLUMNS,
    *facts.DAILY_PERCENTAGES,
)
DETAILED_COLUMNS = (
    "scan_id",
    "scan_status",
    *SECTION_COLUMNS,
    "is_additional_section",
    *METRIC_COLUMNS,
    *LAYOUT_COUNTS,
    *LOG_COLUMNS,
)
NARROW_DETAILED_COLUMNS = tuple(
    column for column in DETAILED_COLUMNS if column != "majority_data"
)

_LAYOUT_KEY = ("store_planogram_id", "planogram_id")


def _with_names(rows: DataFrame, instance: Instance) -> DataFrame:
    return facts.with_master_name(
        facts.with_master_name(rows, instance, "store"), instance, "category"
    )


def unlabelled_facts(instance: Instance, rates: bool = True) -> DataFrame:
    """Build the detailed report's fact rows, without the columns from `layout_labels`."""
    rows, latest_methods = run_concurrently(
        instance.spark,
        partial(facts.scan_bay_reports, instance, rates),
        partial(logs.newest_methods, instance.majority_logs),
    )
    return (
        rows.transform(facts.with_layout_counts, instance)
        .transform(facts.with_section_flag, instance)
        .transform(logs.with_map_by, latest_methods)
        .transform(facts.with_daily, instance)
        .withColumn("scan_status", lit("processed"))
    )


def _layouts(instance: Instance) -> DataFrame:
    layouts = facts.with_planogram(
        instance.compliance_reports.select(*_LAYOUT_KEY).distinct(), instance
    )
    return logs.with_latest_log(layouts, instance.majority_logs)


def layout_labels(instance: Instance) -> DataFrame:
    """Return the planogram name and latest log for each (store planogram, planogram) pair in the reports.

    Building this lookup first means the much larger fact table is shuffled only once for all of these columns.
    """
    return skew_join(
        _layouts(instance),
        logs.newest_log_texts(instance.majority_logs),
        "majority_v2_id",
    )


def as_detailed_report(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the outputs of `unlabelled_facts` and `layout_labels` into the detailed report."""
    return null_safe_skew_join(rows, labels, _LAYOUT_KEY).select(*DETAILED_COLUMNS)


def detailed_facts(instance: Instance) -> DataFrame:
    """Return the detailed report columns plus each row's realogram, bay and report ids.

    The log document is by far the widest column, so `with_log_text` adds it later to avoid shuffling a copy per row.
    """
    return null_safe_skew_join(
        unlabelled_facts(instance), _layouts(instance), _LAYOUT_KEY
    )


def with_log_text(rows: DataFrame, log_texts: DataFrame) -> DataFrame:
    """Join `majority_data` from `logs.log_texts` onto the report rows, placing it before `map_by_value`."""
    columns = list(rows.columns)
    columns.insert(columns.index("map_by_value"), "majority_data")
    return skew_join(rows, log_texts, "majority_v2_id").select(*columns)


def ordered_with_log_text(
    rows: DataFrame, log_texts: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    """Apply `with_log_text` and sort. If the materialized texts can be broadcast, join them after the shuffle."""
    if fits_broadcast(log_texts):
        return with_log_text(
            rows.repartitionByRange(*sort_columns), broadcast(log_texts)
        ).sortWithinPartitions(*sort_columns)
    return with_log_text(rows, log_texts).orderBy(*sort_columns)


def essential_report(instance: Instance) -> DataFrame:
    """Report each scan's planogram compliance and on-shelf availability, before and after shelf work."""
    return (
        facts.scan_bay_reports(instance)
        .transform(facts.with_daily, instance)
        .transform(facts.with_planogram, instance)
        .transform(_with_names, instance)
        .selectExpr(*ESSENTIAL_COLUMNS)
    )


def detailed_report(instance: Instance) -> DataFrame:
    """Build the report with shelf counts, the additional-section flag and the latest majority log."""
    return as_detailed_report(unlabelled_facts(instance), layout_labels(instance))


def enriched_facts(instance: Instance) -> DataFrame:
    """Return denormalized report rows. Store and planogram ids are null when the referenced record is missing."""
    rows, labels = run_concurrently(
        instance.spark,
        partial(unlabelled_facts, instance, rates=False),
        partial(layout_labels, instance),
    )
    rows = facts.with_report_metrics(_with_names(rows, instance), instance)
    return null_safe_skew_join(rows, labels, _LAYOUT_KEY).selectExpr(
        "scan_id",
        "known_store_id AS store_id",
        "store_name",
        "scan_created_at",
        "category_id",
        "category_name",
        "realogram_id",
        "realogram_bay_id",
        "compliance_report_id",
        "section_id",
        "section_name",
        "store_planogram_id",
        "known_planogram_id AS planogram_id",
        "planogram_name",
        "aisle_name",
        "is_additional_section",
        "coalesce(compliance_rate, 0) AS pog_percentage",
        "osa_percentage",
        "pre_osa_percentage AS pre_osa",
        "post_osa_percentage AS post_osa",
        "pre_pog_percentage AS pre_compliance",
        "post_pog_percentage AS post_compliance",
        "facing_compliance_rate",
        "sequence_compliance_rate",
        "initial_pre_compliance",
        "spc_initial_pre_compliance",
        "compliance_rates_json",
        *LAYOUT_COUNTS,
        *LOG_COLUMNS,
    )


def control_totals(report: DataFrame) -> DataFrame:
    """Return one row counting rows, distinct scans and sections, plus additional-section rows if that flag exists."""
    flag_counts = ["count_if(is_additional_section) AS additional_rows"]
    return report.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT scan_id) AS scan_count",
        "count(DISTINCT section_id) AS section_count",
        *(flag_counts if "is_additional_section" in report.columns else []),
    )


def report_summary(instance: Instance) -> DataFrame:
    """Compute the detailed report's control totals using only the joins that affect them."""
    rows = facts.with_section_flag(facts.scan_bay_reports(instance), instance)
    return control_totals(facts.with_daily(rows, instance))


def scan_sections(instance: Instance) -> DataFrame:
    """Count reports per scan and section, flagging sections that the planogram marks as additional placements."""
    flagged = with_flag(
        facts.scan_reports(instance),
        "is_additional_section",
        facts.additional_sections(instance),
    )
    return flagged.groupBy(
        "scan_id", "section_id", "section_name", "is_additional_section"
    ).agg(count("compliance_report_id").alias("report_count"))


def scan_categories(instance: Instance) -> DataFrame:
    """Return the user-selected category and the store planogram's category for each scan and report."""
    planograms = instance.planograms.selectExpr("id AS planogram_id", "category_id")
    planogram_categories = (
        instance.store_planograms.join(planograms, "planogram_id")
        .transform(facts.with_master_name, instance, "category")
        .selectExpr("id AS store_planogram_id", "category_name AS pog_category_name")
    )
    return (
        facts.scan_reports(instance)
        .join(planogram_categories, "store_planogram_id", "left")
        .transform(facts.with_master_name, instance, "category")
        .selectExpr(
            "scan_id",
            "compliance_report_id",
            "category_name AS selected_category_name",
            "pog_category_name",
        )
    )
