"""Daily compliance metrics before (pre) and after (post) staff corrected a shelf. Exact duplicates are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    last,
    trunc,
    unix_date,
    when,
)

from shelfscan.functions.measures import is_higher, mean_ignoring_nan
from shelfscan.operators import facts
from shelfscan.sources.instance import Instance

# Output column -> the daily_compliance column that it averages.
MEAN_COLUMNS = {
    "pre_pog": "pre_compliance",
    "post_pog": "post_compliance",
    "pre_osa": "pre_osa",
    "post_osa": "post_osa",
}


def _mean_aggregates() -> list[Column]:
    return [
        mean_ignoring_nan(column).alias(name) for name, column in MEAN_COLUMNS.items()
    ]


def _distinct_valid_records(daily_compliance: DataFrame) -> DataFrame:
    return daily_compliance.filter(
        "store_planogram_id IS NOT NULL AND compliance_date IS NOT NULL"
    ).distinct()


def with_store(df: DataFrame, instance: Instance) -> DataFrame:
    """Add the `store_id` of each row's store planogram, or null if there is no match."""
    store_lookup = instance.store_planograms.selectExpr(
        "id AS store_planogram_id", "store_id"
    )
    return df.join(store_lookup, "store_planogram_id", "left")


def _store_records(instance: Instance) -> DataFrame:
    return with_store(
        _distinct_valid_records(instance.daily_compliance), instance
    ).filter("store_id IS NOT NULL")


def daily_means(daily_compliance: DataFrame) -> DataFrame:
    """Compute the `MEAN_COLUMNS` per store planogram and day."""
    return (
        _distinct_valid_records(daily_compliance)
        .groupBy("store_planogram_id", "compliance_date")
        .agg(*_mean_aggregates())
    )


def store_means(instance: Instance) -> DataFrame:
    """Compute the `MEAN_COLUMNS` per store over all its records."""
    return _store_records(instance).groupBy("store_id").agg(*_mean_aggregates())


def store_scorecard(instance: Instance) -> DataFrame:
    """Compute the `MEAN_COLUMNS` per store and month, and count records where shelf corrections raised compliance."""
    monthly_metrics = (
        _store_records(instance)
        .groupBy("store_id", trunc("compliance_date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("store_planogram_id").alias("store_planogram_count"),
            *_mean_aggregates(),
            count_if(is_higher("post_compliance", "pre_compliance")).alias(
                "improved_rows"
            ),
        )
    )
    return facts.with_master_name(monthly_metrics, instance, "store").select(
        "store_id",
        "month",
        "store_name",
        "row_count",
        "store_planogram_count",
        *MEAN_COLUMNS,
        "improved_rows",
    )


def compliance_trend(daily_compliance: DataFrame) -> DataFrame:
    """Return daily compliance per store planogram, with a 7-day rolling mean and the previous non-null `post_pog`.

    The windows run over daily aggregates, not raw records, so the number of days bounds the partition size even for
    a heavily skewed store planogram.
    """
    date_window = Window.partitionBy("store_planogram_id").orderBy(
        unix_date("compliance_date")
    )
    week_window = date_window.rangeBetween(-6, 0)
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    correction_date = when(isnotnull("post_pog"), col("compliance_date"))
    return daily_means(daily_compliance).select(
        "store_planogram_id",
        "compliance_date",
        "pre_pog",
        "post_pog",
        avg("pre_pog").over(week_window).alias("week_pre_pog"),
        count("pre_pog").over(week_window).alias("week_days"),
        F.max(correction_date).over(preceding_window).alias("previous_date"),
        last("post_pog", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_post_pog"),
    )
