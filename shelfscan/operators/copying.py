"""Operators that determine which scans a copy creates and build their new requests.

A *work item* is one row per scan to copy, holding its run, scan id, batch and new capture time.
The steps that process work items also need `copy_id`, a unique row number used as the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    sort_array,
    struct,
)

from shelfscan.functions.json_shield import plain_text
from shelfscan.functions.json_values import to_exact_json, json_type, unescape_keys
from shelfscan.functions.payloads import (
    AUTO,
    COPY_MODES,
    SET_KEYS,
    is_kept,
    classify_key,
    build_copy_request,
    read_request_bodies,
    with_request_body,
)
from shelfscan.operators.calls import GATE_THRESHOLD_PERCENT, outcome_counts
from shelfscan.operators.files import file_links, file_sizes, with_availability
from shelfscan.operators.joins import skew_join, with_flag
from shelfscan.operators.pruning import prune_by_id_ranges
from shelfscan.operators.ranking import with_batches, with_ordinal
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize

# A run copies each scan once. The same scan in a different run, mode or store is a separate copy.
RUN_KEY = ("run_id", "copy_mode", "store_id")
# Put the highest-cardinality column first in each key, because Spark sorts fastest on the first column.
COPY_KEY = ("source_scan_id", *RUN_KEY)
BATCH_KEY = ("batch", *RUN_KEY)
WORK_COLUMNS = ("copy_id", *COPY_KEY, "batch", "captured_at")


def work_for_scans(
    scans: DataFrame, copy_mode: str, store_id: int, captured_at: int, run_id: int
) -> DataFrame:
    """Build the work items, including `copy_id`, for a single run that copies all of `scans`."""
    if copy_mode not in COPY_MODES:
        raise ValueError(f"copy mode must be one of {COPY_MODES}, got {copy_mode!r}")
    return with_batches(scans.selectExpr("id AS scan_id")).selectExpr(
        "ordinal AS copy_id",
        f"{run_id:d}L AS run_id",
        f"'{copy_mode}' AS copy_mode",
        f"{store_id:d}L AS store_id",
        "scan_id AS source_scan_id",
        "batch",
        f"{captured_at:d}L AS captured_at",
    )


def work_for_requests(requested_scans: DataFrame) -> DataFrame:
    """Build the work items for the runs in `requested_scans`."""
    return requested_scans.selectExpr(
        "run_id",
        "copy_mode",
        "target_store_id AS store_id",
        "scan_id AS source_scan_id",
        "batch",
        "captured_at",
    )


def renumber_batches(work_items: DataFrame) -> DataFrame:
    """Reassign batch numbers within each run for a subset of the work items of earlier runs."""
    scans = materialize(
        work_items.select(
            *COPY_KEY, "captured_at", col("source_scan_id").alias("scan_id")
        ),
        "work",
    )
    return with_batches(scans, within=RUN_KEY).select(*COPY_KEY, "batch", "captured_at")


def copy_eligibility(instance: Instance) -> DataFrame:
    """Return each scan's file counts, request body source and, per copy mode, any reason it cannot be copied."""
    file_counts = (
        with_availability(file_links(instance), instance.image_files)
        .groupBy("scan_id")
        .agg(
            count("*").alias("file_count"),
            count_if("available").alias("available_count"),
        )
    )
    scans = instance.scans.withColumnRenamed("id", "scan_id")
    requests = read_request_bodies(
        scans, ["scan_id", "body_source", "mapped_problem", "auto_problem"]
    )
    joined = requests.join(file_counts, "scan_id", "left").fillna(
        0, ["file_count", "available_count"]
    )
    reasons = (
        f"coalesce({m}_problem, if(available_count = 0, 'no_files', NULL)) AS {m}_reason"
        for m in COPY_MODES
    )
    return joined.selectExpr(
        "scan_id", "file_count", "available_count", "body_source", *reasons
    )


def profile_payload_keys(scans: DataFrame) -> DataFrame:
    """Count scans per top-level request key and JSON type. `treatment` is how a copy handles the key."""
    members = with_request_body(scans).selectExpr(
        "id", "explode_outer(body) AS (key_name, value)"
    )
    return (
        members.filter("key_name IS NOT NULL")
        .groupBy(
            plain_text(col("key_name")).alias("key_name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(count("*").alias("scan_count"), F.min("id").alias("first_scan_id"))
        .withColumn("treatment", classify_key(col("key_name")))
    )


def get_incomplete_batches(work_items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the work items of batches not fully recorded in the ledger, flagging unrecorded rows with `is_open`.

    Recorded rows are included because the quality gate evaluates whole batches, even one that an interruption left
    partially recorded.
    """
    recorded = ledger.select(*COPY_KEY).join(work_items, list(COPY_KEY), "left_semi")
    flagged = with_flag(work_items, "recorded", recorded).selectExpr(
        "* EXCEPT (recorded)", "NOT recorded AS is_open"
    )
    any_open = bool_or("is_open").over(Window.partitionBy(*BATCH_KEY))
    return flagged.withColumn("any_open", any_open).filter("any_open").drop("any_open")


def work_files(work_items: DataFrame, scan_files: DataFrame) -> DataFrame:
    """Return one row per work item and distinct file of its source scan."""
    links = scan_files.selectExpr("scan_id AS source_scan_id", "file_id").dropna()
    return (
        work_items.join(links, "source_scan_id")
        .select("copy_id", "file_id", *BATCH_KEY)
        .distinct()
    )


def batches_failing_gate(files: DataFrame, stage: str = "fetch") -> DataFrame:
    """Return batches with too few distinct files `available`, with the failed `gate`. Batches without files pass."""
    distinct_files = files.select("file_id", *BATCH_KEY, "available").distinct()
    availability = distinct_files.groupBy(*BATCH_KEY).agg(
        expr("100 * count_if(available) div count(*) AS percent")
    )
    return availability.filter(col("percent") < GATE_THRESHOLD_PERCENT[stage]).select(
        *BATCH_KEY, lit(f"{stage}_gate").alias("gate")
    )


def with_filtered_request(work_items: DataFrame, scans: DataFrame) -> DataFrame:
    """Materialize the work items with each filtered request (`kept_keys`, `kept_json`) or its validation `problem`."""
    requests = work_items.join(
        scans.selectExpr("id AS source_scan_id", "provided_values"), "source_scan_id"
    )
    intermediate_columns = {
        "kept": map_filter("body", lambda key, _: is_kept(key, col("copy_mode")))
    }
    output_columns = {
        "problem": expr(f"if(copy_mode = '{AUTO}', auto_problem, mapped_problem)"),
        "kept_keys": unescape_keys(map_keys("kept")),
        "kept_json": to_exact_json(col("kept")),
    }
    return read_request_bodies(
        requests,
        [*work_items.columns, *output_columns],
        intermediate_columns,
        output_columns,
    )


def with_outcome(
    requests: DataFrame, files: DataFrame, failed_batches: DataFrame
) -> DataFrame:
    """Assign a `status` and `reason` to the work items in `requests`, the output of `with_filtered_request`.

    All scans in `failed_batches` fail at their batch's first `gate`. Otherwise an invalid request skips a mapped
    copy and fails an auto copy, a scan with no available file is skipped, and the rest are created.
    """
    flagged = with_flag(
        requests, "has_files", files.filter("available").select("copy_id")
    )
    return skew_join(
        flagged,
        failed_batches.groupBy(*BATCH_KEY).agg(F.min("gate").alias("gate")),
        BATCH_KEY,
    ).selectExpr(
        *WORK_COLUMNS,
        f"""CASE WHEN gate IS NOT NULL OR (problem IS NOT NULL AND copy_mode = '{AUTO}') THEN 'failed'
                 WHEN problem IS NOT NULL OR NOT has_files THEN 'skipped' ELSE 'created' END AS status""",
        "coalesce(gate, problem, if(has_files, NULL, 'no_files')) AS reason",
    )


def with_rewritten_request(
    copies: DataFrame,
    uploaded_files: DataFrame,
    requests: DataFrame,
    **array_columns: str,
) -> DataFrame:
    """Add each copy's rewritten `payload`, its `payload_keys`, and the source and target ids of its files.

    `uploaded_files` has one row per copy and file, with the file's `upload_id` in the target. `array_columns`
    maps the names of additional output arrays to the `uploaded_files` columns to collect.
    """
    array_columns = {
        "source_file_ids": "file_id",
        "upload_ids": "upload_id",
    } | array_columns
    sorted_files = sort_array(collect_list(struct(*array_columns.values()))).alias(
        "files"
    )
    files_by_copy = uploaded_files.groupBy("copy_id").agg(sorted_files)
    joined = copies.join(files_by_copy, "copy_id").join(
        requests.select("copy_id", "kept_keys", "kept_json"), "copy_id"
    )
    return joined.select(
        *copies.columns,
        *(col("files")[column].alias(name) for name, column in array_columns.items()),
        sort_array(concat("kept_keys", lit(list(SET_KEYS)))).alias("payload_keys"),
        build_copy_request(
            *map(col, ("kept_json", "store_id", "files.upload_id", "captured_at"))
        ).alias("payload"),
    )


def copy_preview(work_items: DataFrame, source: Instance) -> DataFrame:
    """Dry-run a copy, returning outcome counts and the files and bytes that new scans need, per run with work items."""
    work_items = with_ordinal(work_items, "copy_id", COPY_KEY)
    links = materialize(work_files(work_items, source.scan_files), "links")
    links_with_sizes = links.join(
        file_sizes(prune_by_id_ranges(source.file_store, links.select("file_id"))),
        "file_id",
        "left",
    )
    files = materialize(
        links_with_sizes.withColumn("available", isnotnull("byte_count")), "files"
    )
    outcomes = with_outcome(
        with_filtered_request(work_items, source.scans),
        files,
        batches_failing_gate(files),
    )
    outcomes = materialize(outcomes, "outcomes")
    required_files = files.filter("available").join(
        outcomes.filter("status = 'created'"), "copy_id", "left_semi"
    )
    file_totals = (
        required_files.dropDuplicates(["run_id", "file_id"])
        .groupBy("run_id")
        .agg(count("*").alias("file_count"), F.sum("byte_count").alias("byte_count"))
    )
    counts = outcomes.groupBy("run_id").agg(*outcome_counts())
    return counts.join(file_totals, "run_id", "left").fillna(
        0, ["file_count", "byte_count"]
    )
