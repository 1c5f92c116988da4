"""Shelf metrics aggregated from compliance reports. Rows do not fan out by bay here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from shelfscan.functions.measures import total
from shelfscan.operators import facts
from shelfscan.operators.joins import skew_join
from shelfscan.operators.ranking import first_per_group, top_per_group
from shelfscan.operators.selection import is_completed
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _completed_reports(instance: Instance, rates: bool = False) -> DataFrame:
    return facts.reported_scans(
        instance.with_tables(scans=instance.scans.filter(is_completed())), rates
    )


def category_totals(instance: Instance) -> DataFrame:
    """Sum the facings of completed scans at three levels: `store` (per category and store), `category` and `all`."""
    scan_totals = (
        _completed_reports(instance, rates=True)
        .groupBy("scan_id", "category_id", "store_id")
        .agg(
            lit(1).alias("scan_count"),
            count("*").alias("report_count"),
            *map(total, facts.SHELF_COUNTS),
        )
    )
    count_columns = ["scan_count", "report_count", *facts.SHELF_COUNTS]
    stacked = scan_totals.selectExpr(
        """stack(3, 'store', category_id, store_id, 'category', category_id, NULL, 'all', NULL, NULL)
           AS (level, category_id, store_id)""",
        *count_columns,
    )
    # Unlike a rollup, this produces a grand total row even when there are no scans.
    grand_total_row = instance.spark.range(1).selectExpr("'all' AS level")
    return (
        stacked.unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("level", "category_id", "store_id")
        .agg(*map(total, count_columns))
        .selectExpr(
            "*",
            "try_divide(oos_count, ok_count + wandering_count + oos_count) AS oos_share",
        )
    )


def out_of_stock_hotspots(instance: Instance, top_n: int = 10) -> DataFrame:
    """Return each store's `top_n` shelf sections by out-of-stock facings across its completed scans."""
    section_key = ["store_planogram_id", "section_id"]
    totals = (
        _completed_reports(instance, rates=True)
        .dropna(subset=["store_id", *section_key])
        .groupBy("store_id", *section_key)
        .agg(total("oos_count"), total("hole_count"), count("*").alias("report_count"))
    )
    hotspots = top_per_group(
        totals.filter("oos_count > 0"),
        ["store_id"],
        [desc("oos_count"), *section_key],
        top_n,
    )
    return hotspots.select(
        "store_id", "position", *section_key, "oos_count", "hole_count", "report_count"
    )


def latest_state(instance: Instance) -> DataFrame:
    """Return the latest observation per shelf section, with its age in days relative to the latest one overall."""
    section_key = ["store_planogram_id", "section_id"]
    observations = _completed_reports(instance).dropna(
        subset=["scan_created_at", *section_key]
    )
    newest_first = [
        desc("scan_created_at"),
        desc("scan_id"),
        desc("compliance_report_id"),
    ]
    latest = facts.with_rates(
        first_per_group(observations, section_key, newest_first)
    ).selectExpr(
        *section_key,
        "scan_id",
        "scan_created_at AS scanned_at",
        "compliance_report_id",
        "compliance_rate",
        "oos_count",
    )
    latest = materialize(latest, "shelf_states")
    return latest.withColumn(
        "age_days", datediff(latest.select(F.max("scanned_at")).scalar(), "scanned_at")
    )


def category_mismatches(scan_categories: DataFrame) -> DataFrame:
    """Compute how often the user-selected category differs from the matched planogram's category."""
    selected_col = "selected_category_name"
    pog_col = "pog_category_name"
    categorized = scan_categories.dropna(subset=[selected_col, pog_col])
    per_scan = materialize(
        categorized.groupBy(selected_col, pog_col, "scan_id").count(), "scan_categories"
    )
    totals = per_scan.groupBy(selected_col).agg(
        count_distinct("scan_id").alias("selected_scans")
    )
    mismatches = (
        per_scan.filter(col(selected_col) != col(pog_col))
        .groupBy(selected_col, pog_col)
        .agg(F.sum("count").alias("report_count"), count("*").alias("scan_count"))
    )
    return skew_join(mismatches, totals, selected_col, "inner").selectExpr(
        "*", "scan_count / selected_scans AS share"
    )


def approx_coverage(instance: Instance) -> DataFrame:
    """Estimate distinct counts of scans, sections and store planograms with reports, at levels `store` and `all`.

    The grand total merges the per-store sketches, so the reports are read once and no raw ids are shuffled.
    """
    id_columns = {
        "scan_count": "scan_id",
        "section_count": "section_id",
        "store_planogram_count": "store_planogram_id",
    }
    sketches = (
        hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in id_columns.items()
    )
    reports = facts.reported_scans(instance)
    per_store = reports.groupBy("store_id").agg(
        count("*").alias("report_count"), *sketches
    )
    grand_total = per_store.agg(
        total("report_count"), *(hll_union_agg(name).alias(name) for name in id_columns)
    )
    return (
        per_store.selectExpr("'store' AS level", "*")
        .unionByName(
            grand_total.selectExpr("'all' AS level", "*"), allowMissingColumns=True
        )
        .withColumns({name: hll_sketch_estimate(name) for name in id_columns})
    )


def approx_compliance_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the compliance rate per planogram."""
    rates = reports.select("planogram_id", "compliance_rate").dropna()
    quantiles = percentile_approx(
        "compliance_rate", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    )
    return (
        rates.groupBy("planogram_id")
        .agg(count("*").alias("report_count"), quantiles.alias("rates"))
        .selectExpr(
            "planogram_id",
            "report_count",
            "rates[0] AS p10",
            "rates[1] AS p50",
            "rates[2] AS p90",
        )
    )
