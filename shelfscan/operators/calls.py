"""Analysis of the service calls logged by copy runs: fetching a file, storing a file and creating a scan.

The log can contain duplicate calls. A null `ok` counts as a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    create_map,
    expr,
    lit,
    max_by,
    try_divide,
    unix_micros,
)

from shelfscan.functions.measures import percentage
from shelfscan.operators.joins import skew_join, with_flag

# Minimum percentage of a batch's items that must succeed in each stage, and maximum attempts per batch.
GATE_THRESHOLD_PERCENT = {"fetch": 80, "store": 80, "create": 50}
MAX_ATTEMPTS = 4


def logged_calls(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per call, with the `run_id` and the run's start date as `run_day`."""
    return runs.selectExpr("run_id", "date(started_at) AS run_day", "inline(calls)")


def get_file_transfer_status(
    service_calls: DataFrame, file_ids: DataFrame
) -> DataFrame:
    """Derive `upload_id`, `sha256` and `fetched` for the given files from a service copy's calls.

    An uploaded file always counts as fetched. Other files count only if their latest fetch succeeded.
    """
    calls = service_calls.filter("stage IN ('fetch', 'store')").withColumnRenamed(
        "item_id", "file_id"
    )
    calls_by_file = calls.join(file_ids, "file_id", "left_semi").groupBy("file_id")
    return calls_by_file.agg(
        expr(
            "min_by(struct(new_id, sha256), called_at) FILTER (WHERE stage = 'store' AND ok) AS upload"
        ),
        expr("max_by(ok, called_at) FILTER (WHERE stage = 'fetch') AS fetched"),
    ).selectExpr(
        "file_id",
        "upload.new_id AS upload_id",
        "upload.sha256",
        "upload IS NOT NULL OR fetched AS fetched",
    )


def created_scans(service_calls: DataFrame) -> DataFrame:
    """Return a service copy's successful create calls, with `source_scan_id` and the assigned `target_scan_id`."""
    return service_calls.filter("stage = 'create' AND ok").selectExpr(
        *("item_id AS source_scan_id", "run_id", "copy_mode", "store_id"),
        *("new_id AS target_scan_id", "called_at", "request"),
    )


def call_progress(service_calls: DataFrame) -> DataFrame:
    """Summarise call count, bytes, throughput and latest response per run, follow-up, attempt, stage and error."""
    elapsed_seconds = (
        unix_micros(F.max("called_at")) - unix_micros(F.min("called_at"))
    ) / 1e6
    return service_calls.groupBy(
        "run_id", "copy_mode", "store_id", "follow_up", "attempt", "stage", "error"
    ).agg(
        F.count("*").alias("call_count"),
        F.sum("byte_count").alias("byte_count"),
        F.round(try_divide(F.count("*") - 1, elapsed_seconds), 1).alias(
            "calls_per_second"
        ),
        F.max("called_at").alias("last_call_at"),
        max_by("answer", "called_at").alias("last_answer"),
    )


def quality_gates(calls: DataFrame) -> DataFrame:
    """Check the success rate of distinct items against the stage's threshold, per batch attempt and stage."""
    group_keys = ["run_id", "batch", "attempt", "stage"]
    valid_calls = calls.dropna(subset=["batch", "attempt", "item_id"]).filter(
        col("stage").isin(*GATE_THRESHOLD_PERCENT)
    )
    items = valid_calls.groupBy(*group_keys, "item_id").agg(bool_or("ok").alias("ok"))
    counts = items.groupBy(*group_keys).agg(
        F.count("*").alias("attempted"), count_if("ok").alias("succeeded")
    )
    thresholds = create_map(
        *(lit(x) for entry in GATE_THRESHOLD_PERCENT.items() for x in entry)
    )
    return counts.withColumns(
        {
            "percent": expr("int(100 * succeeded div attempted)"),
            "gate_percent": thresholds[col("stage")],
        }
    ).withColumn("under_gate", expr("percent < gate_percent"))


def retry_candidates(calls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the scans whose create calls all failed within a run, with their remaining attempts."""
    create_calls = calls.filter("stage = 'create'").dropna(
        subset=["item_id", "attempt"]
    )
    attempts = create_calls.groupBy("run_id", "item_id", "attempt").agg(
        expr("bool_or(ok IS TRUE) AS ok"), F.min("error").alias("error")
    )
    scans = attempts.groupBy("run_id", "item_id").agg(
        expr("bool_or(ok) AS created"),
        expr("max(attempt) AS attempts"),
        expr("max_by(error, attempt) AS last_error"),
    )
    return scans.filter("NOT created").selectExpr(
        "run_id",
        "item_id AS source_scan_id",
        "attempts",
        f"greatest({max_attempts:d} - attempts, 0) AS attempts_left",
        "last_error",
        f"if(attempts < {max_attempts:d}, 'retry', 'exhausted') AS state",
    )


def transfer_errors(calls: DataFrame) -> DataFrame:
    """Count failed calls, affected runs and calls recovered by a later attempt, per day, stage and error."""
    item_keys = ["run_id", "stage", "item_id"]
    valid_calls = calls.dropna(subset=["stage", "item_id", "attempt"])
    successes = (
        valid_calls.filter("ok")
        .groupBy(*item_keys)
        .agg(F.max("attempt").alias("last_success"))
    )
    failures = skew_join(
        valid_calls.filter("ok IS NOT TRUE").distinct(), successes, item_keys
    )
    return failures.groupBy("run_day", "stage", "error").agg(
        expr("count(*) AS failed_calls"),
        expr("count(DISTINCT run_id) AS run_count"),
        expr("count_if(last_success > attempt) AS recovered_calls"),
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions over `status`: scan counts by outcome and two percentages of created scans.

    `success_rate` excludes failed scans from its denominator, so five created and five failed gives 100.
    `created_rate` uses all scans as its denominator.
    """
    total = F.count("status")
    counts = {
        status: count_if(col("status") == status)
        for status in ("created", "failed", "skipped")
    }
    return [
        total.alias("total"),
        *(count.alias(status) for status, count in counts.items()),
        percentage(counts["created"], total - counts["failed"]).alias("success_rate"),
        percentage(counts["created"], total).alias("created_rate"),
    ]


def run_summary(
    run_ids: DataFrame, requested_scans: DataFrame, calls: DataFrame
) -> DataFrame:
    """Summarise the outcomes of the requested scans per batch from the call log. Batch 0 holds each run's totals.

    A scan has failed if all its create calls failed, or if it has none and its batch had a failed file transfer
    on the final attempt.
    """
    create_results = (
        calls.filter("stage = 'create'")
        .groupBy("run_id", col("item_id").alias("scan_id"))
        .agg(expr("bool_or(ok IS TRUE) AS created"))
    )
    final_failures = calls.filter(
        f"stage IN ('fetch', 'store') AND attempt >= {MAX_ATTEMPTS} AND ok IS NOT TRUE"
    )
    scans = (
        requested_scans.join(create_results, ["run_id", "scan_id"], "left")
        .transform(with_flag, "given_up", final_failures.select("run_id", "batch"))
        .selectExpr(
            "run_id",
            "explode(array(batch, 0L)) AS batch",
            "CASE WHEN created THEN 'created' WHEN NOT created OR given_up THEN 'failed' ELSE 'skipped' END AS status",
        )
    )
    run_placeholders = run_ids.selectExpr(
        "run_id", "0L AS batch", "string(NULL) AS status"
    )
    return (
        scans.unionByName(run_placeholders)
        .groupBy("run_id", "batch")
        .agg(*outcome_counts())
    )
