"""Parse and validate the manually entered id lists of copy requests, and batch the requested scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, posexplode, transform, when

from shelfscan.functions.id_lists import integer_value, tokens
from shelfscan.functions.measures import epoch_seconds
from shelfscan.functions.payloads import COPY_MODES
from shelfscan.operators.ranking import with_batches
from shelfscan.sources.scratch import materialize


def parse_id_tokens(runs: DataFrame) -> DataFrame:
    """Explode each run's `scan_ids` into one row per token, with the parsed `scan_id` or an error in `problem`."""
    exploded = runs.select(
        "run_id", posexplode(tokens("scan_ids")).alias("index", "token")
    )
    return exploded.withColumn("value", integer_value(col("token"))).selectExpr(
        "run_id",
        "index + 1L AS position",
        "token",
        "CASE WHEN value > 0 THEN value END AS scan_id",
        "CASE WHEN value IS NULL THEN 'not_integer' WHEN value <= 0 THEN 'not_positive' END AS problem",
    )


def _with_validation(runs: DataFrame) -> DataFrame:
    """Add `token_count`, the distinct valid `ids`, and the rejection `reason` (null for valid runs)."""
    rejection_reason = (
        when(expr("size(listed) = 0"), "no_ids")
        .when(expr("exists(listed, id -> id IS NULL)"), "not_integer")
        .when(expr("array_min(listed) <= 0"), "not_positive")
        .when(expr("target_store_id IS NULL"), "no_store")
        .when(col("copy_mode").isin(*COPY_MODES), None)
        .otherwise("bad_mode")
    )
    validation_columns = {
        "reason": rejection_reason,
        "token_count": expr("bigint(size(listed))"),
        "ids": expr("array_distinct(filter(listed, id -> id > 0))"),
    }
    # Use a generator so the list is parsed once. With a plain column, a filter would re-parse it for each rule.
    parsed_ids = explode(array(transform(tokens("scan_ids"), integer_value)))
    return runs.withColumn("listed", parsed_ids).withColumns(validation_columns)


def accepted_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that pass validation, with their distinct `ids`."""
    return _with_validation(runs).filter("reason IS NULL").select(*runs.columns, "ids")


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that fail validation, with the reason and raw id list. One invalid token rejects the run."""
    return (
        _with_validation(runs)
        .filter("reason IS NOT NULL")
        .select("run_id", "reason", "scan_ids")
    )


def validate_requests(runs: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per run with its validation result and counts of tokens, distinct ids and unknown ids."""
    validated_runs = _with_validation(runs)
    requested_ids = validated_runs.selectExpr("run_id", "explode(ids) AS id")
    unknown_counts = (
        requested_ids.join(scans.select("id"), "id", "left_anti")
        .groupBy("run_id")
        .count()
    )
    return validated_runs.join(unknown_counts, "run_id", "left").selectExpr(
        "run_id",
        "reason IS NULL AS accepted",
        "reason",
        "token_count",
        "bigint(size(ids)) AS distinct_ids",
        "coalesce(count, 0) AS unknown_ids",
    )


def requested_scans(runs: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the existing scans requested by each accepted run, batched within the run.

    Each row also includes its run's settings: `copy_mode`, `target_store_id` and `captured_at`.
    """
    requested = accepted_runs(runs).select(
        "run_id",
        explode("ids").alias("scan_id"),
        "copy_mode",
        "target_store_id",
        epoch_seconds("started_at").alias("captured_at"),
    )
    existing_scans = requested.join(
        scans.selectExpr("id AS scan_id", "store_id", "created_at"), "scan_id"
    )
    return with_batches(materialize(existing_scans, "requested"), within=["run_id"])
