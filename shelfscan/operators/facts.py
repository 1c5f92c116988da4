"""Transformations that join scans to their reports and to the tables those reports reference.

Each step adds a few columns without dropping rows, so a job composes only the steps it needs. The data can be heavily
skewed towards one store planogram or the null key of scans without reports; every join here can split such a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from shelfscan.functions.json_values import (
    as_number,
    as_whole_number,
    non_empty_object_text,
    value_at,
    with_parsed_json,
)
from shelfscan.operators.joins import left_join_one_to_many, skew_join, with_flag
from shelfscan.operators.ranking import first_per_group
from shelfscan.sources.instance import Instance

# Report column -> key of the facing count in a report's rates JSON.
SHELF_COUNTS = {
    "ok_count": "correct",
    "wandering_count": "wandering",
    "oos_count": "missing",
    "hole_count": "empty",
}
_RATE_KEYS = {"osa_percentage": "osa", **SHELF_COUNTS}

# Join keys from a report to other tables.
_REPORT_JOIN_KEYS = (
    "realogram_id",
    "section_id",
    "store_planogram_id",
    "planogram_id",
    "scan_created_date",
)

# Report column -> daily_compliance column, before and after shelf corrections.
DAILY_PERCENTAGES = {
    "pre_pog_percentage": "pre_compliance",
    "post_pog_percentage": "post_compliance",
    "pre_osa_percentage": "pre_osa",
    "post_osa_percentage": "post_osa",
}


def _scans(instance: Instance) -> DataFrame:
    return instance.scans.selectExpr(
        "id AS scan_id",
        "store_id",
        "created_at AS scan_created_at",
        "selected_category_id AS category_id",
        "active_realogram_id",
    )


def _reports(instance: Instance, rates: bool = False) -> DataFrame:
    reports = instance.compliance_reports.withColumnRenamed(
        "id", "compliance_report_id"
    )
    return with_rates(reports) if rates else reports


def _key_by_active_realogram(realograms: DataFrame) -> DataFrame:
    """Add `active_realogram_id` as the join key to scans, so that unmatched scans get a null `realogram_id`."""
    return realograms.selectExpr("*", "realogram_id AS active_realogram_id")


def scan_reports(instance: Instance) -> DataFrame:
    """Return one row per scan and report of its active realogram, if that exists. Scans without reports get one row."""
    realograms = _key_by_active_realogram(
        instance.realogram_bays.select("realogram_id").distinct()
    )
    return left_join_one_to_many(
        skew_join(_scans(instance), realograms, "active_realogram_id"),
        _reports(instance),
        ["realogram_id"],
    )


def reported_scans(instance: Instance, rates: bool = False) -> DataFrame:
    """Return the `scan_reports` rows that have a report. If `rates` is set, reports are parsed by `with_rates`."""
    scans = _scans(instance).withColumnRenamed("active_realogram_id", "realogram_id")
    scans_with_realogram = scans.join(
        instance.realogram_bays, "realogram_id", "left_semi"
    )
    return skew_join(
        _reports(instance, rates), scans_with_realogram, "realogram_id", "inner"
    )


def scan_first_reports(instance: Instance) -> DataFrame:
    """Return one row per scan, with its lowest-id report if it has any."""
    first_reports = first_per_group(
        _reports(instance), ["realogram_id"], ["compliance_report_id"]
    )
    reports_with_realogram = first_reports.join(
        instance.realogram_bays, "realogram_id", "left_semi"
    )
    return skew_join(
        _scans(instance),
        _key_by_active_realogram(reports_with_realogram),
        "active_realogram_id",
    )


def scan_bay_reports(instance: Instance, rates: bool = False) -> DataFrame:
    """Return one row per scan, bay and report. `realogram_id` is null unless the scan's active realogram exists.

    If `rates` is set, each report is parsed by `with_rates` before the joins fan it out.
    """
    bays = _key_by_active_realogram(instance.realogram_bays).withColumnRenamed(
        "bay_id", "realogram_bay_id"
    )
    scan_bays = left_join_one_to_many(_scans(instance), bays, ["active_realogram_id"])
    rows = left_join_one_to_many(scan_bays, _reports(instance, rates), ["realogram_id"])
    return _zero_fill_missing_reports(rows) if rates else rows


def _zero_fill_missing_reports(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: expr(f"if(compliance_report_id IS NULL, 0, {name})")
            for name in _RATE_KEYS
        }
    )


def with_report_metrics(rows: DataFrame, instance: Instance) -> DataFrame:
    """Join each report's names and rates (parsed by `with_rates`) late, so earlier joins do not carry those columns."""
    metrics = _reports(instance, rates=True).drop(*_REPORT_JOIN_KEYS)
    base_rows = rows.drop(
        "compliance_rates", *metrics.drop("compliance_report_id").columns
    )
    return _zero_fill_missing_reports(
        skew_join(base_rows, metrics, "compliance_report_id")
    )


def with_rates(rows: DataFrame) -> DataFrame:
    """Parse `compliance_rates` into `osa_percentage` and the shelf counts, and keep it as `compliance_rates_json`.

    A missing key or an invalid document yields 0. A value of the wrong type yields null.
    """
    parsers = {"osa_percentage": as_number} | dict.fromkeys(
        SHELF_COUNTS, as_whole_number
    )
    raw_values = {name: value_at("rates", key) for name, key in _RATE_KEYS.items()}
    return (
        with_parsed_json(rows, "rates", "compliance_rates")
        .withColumns(
            {
                **raw_values,
                "compliance_rates_json": non_empty_object_text(
                    "rates", "compliance_rates"
                ),
            }
        )
        .withColumns(
            {
                name: when(isnull(name), 0).otherwise(parse(col(name)))
                for name, parse in parsers.items()
            }
        )
        .drop("rates", "compliance_rates")
    )


def with_daily(
    rows: DataFrame, instance: Instance, lowest_only: bool = False
) -> DataFrame:
    """Add the daily percentages of the report's store planogram, defaulting to 0.

    Multiple records for the same day fan out the row, unless `lowest_only` is set to keep only the lowest record.
    """
    join_keys = ["store_planogram_id", "scan_created_date"]
    zero_if_null = {name: expr(f"coalesce({name}, 0)") for name in DAILY_PERCENTAGES}
    daily_compliance = instance.daily_compliance.selectExpr(
        "store_planogram_id",
        "compliance_date AS scan_created_date",
        "initial_pre_compliance AS spc_initial_pre_compliance",
        *(f"{column} AS {name}" for name, column in DAILY_PERCENTAGES.items()),
    )
    if lowest_only:
        return skew_join(
            rows,
            first_per_group(daily_compliance, join_keys, list(zero_if_null.values())),
            join_keys,
        ).withColumns(zero_if_null)
    return left_join_one_to_many(rows, daily_compliance, join_keys).withColumns(
        zero_if_null
    )


def with_planogram(rows: DataFrame, instance: Instance) -> DataFrame:
    """Add the `planogram_name` of the report's own planogram, and `known_planogram_id` if that planogram exists."""
    name_lookup = instance.planograms.selectExpr(
        "id AS planogram_id", "id AS known_planogram_id", "name AS planogram_name"
    )
    return rows.join(name_lookup, "planogram_id", "left")


def with_master_name(rows: DataFrame, instance: Instance, kind: str) -> DataFrame:
    """Add `<kind>_name` and `known_<kind>_id` where `<kind>_id` is in the master data. `kind` is store or category."""
    master_records = instance.master_data.filter(col("kind") == kind)
    name_lookup = master_records.selectExpr(
        f"id AS {kind}_id", f"id AS known_{kind}_id", f"name AS {kind}_name"
    )
    return rows.join(name_lookup, f"{kind}_id", "left")


def additional_sections(instance: Instance) -> DataFrame:
    """The (`store_planogram_id`, `section_id`) in which some product is an additional placement."""
    sections = instance.planograms.selectExpr(
        "id AS planogram_id", "inline(sections) AS (section_id, products)"
    )
    matching_sections = sections.filter(
        "concat_ws(' ', products.action, products.merch_method) RLIKE '(?i)additional'"
    )
    store_planograms = instance.store_planograms.selectExpr(
        "id AS store_planogram_id", "planogram_id"
    )
    return store_planograms.join(matching_sections, "planogram_id").select(
        "store_planogram_id", "section_id"
    )


def with_section_flag(rows: DataFrame, instance: Instance) -> DataFrame:
    """Add `is_additional_section`: whether any report of the row's scan marks the row's section as additional."""
    additional_section_reports = instance.compliance_reports.join(
        additional_sections(instance), ["store_planogram_id", "section_id"], "left_semi"
    )
    return with_flag(
        rows,
        "is_additional_section",
        additional_section_reports.select("realogram_id", "section_id"),
    )


def with_layout_counts(rows: DataFrame, instance: Instance) -> DataFrame:
    """Add the distinct and total counts of planograms referenced by the scan's reports, and its realogram counts."""
    planogram_counts = (
        instance.compliance_reports.groupBy("realogram_id", "planogram_id")
        .count()
        .dropna()
    )
    counts = planogram_counts.groupBy("realogram_id").agg(
        count("*").alias("layouts"), F.sum("count").alias("uses")
    )
    return skew_join(rows, counts, "realogram_id").selectExpr(
        "* EXCEPT (layouts, uses)",
        "coalesce(layouts, 0) AS planogram_unique_count",
        "coalesce(uses, 0) AS planogram_all_count",
        "bigint(realogram_id IS NOT NULL) AS realogram_unique_count",
        "bigint(realogram_id IS NOT NULL) AS realogram_all_count",
    )
