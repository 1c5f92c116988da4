"""Reconcile the call log of a service copy with the scans that exist in the target.

A call can create a scan even if no response arrives, and is then retried or recorded as failed. The target stores each
scan's request, which references uploads unique to that copy. Such scans can therefore be matched to their calls by
request, regardless of how the target changed key order, whitespace, escaping or number formatting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, struct

from shelfscan.functions.json_values import to_exact_json, json_digest
from shelfscan.functions.payloads import WRAPPER_KEY, read_request_bodies
from shelfscan.operators.copying import COPY_KEY
from shelfscan.operators.joins import skew_join
from shelfscan.operators.ranking import first_per_group, with_ordinal
from shelfscan.sources.scratch import materialize


def _with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return read_request_bodies(
        df, [*columns, "digest"], {"digest": json_digest(to_exact_json(col("body")))}
    )


def _sent_requests(calls: DataFrame) -> DataFrame:
    """Return each copy's deduplicated create requests, with the `target_scan_id` issued for each, if any."""
    column_renames = {"item_id": "source_scan_id", "new_id": "target_scan_id"}
    create_calls = calls.filter("stage = 'create'").withColumnsRenamed(column_renames)
    wrapped_payload = concat(lit(f'{{"{WRAPPER_KEY}":'), "request.payload", lit("}"))
    requests = _with_digest(
        create_calls.withColumn("provided_values", wrapped_payload),
        [*COPY_KEY, "target_scan_id", "request"],
    )
    return materialize(
        first_per_group(
            requests, [*COPY_KEY, "digest"], [asc_nulls_last("target_scan_id")]
        ),
        "requests",
    )


def _match_unanswered_copies(
    unanswered: DataFrame, unmatched_scans: DataFrame
) -> DataFrame:
    """Match unanswered copies to scans one-to-one, joining on request digest and row number within each digest."""
    copies = with_ordinal(
        unanswered.drop("target_scan_id").dropna(subset="digest"),
        "turn",
        COPY_KEY,
        ["digest"],
    )
    scans = with_ordinal(
        unmatched_scans.dropna(), "turn", ["target_scan_id"], ["digest"]
    )
    return materialize(
        first_per_group(
            copies.join(scans, ["digest", "turn"]), COPY_KEY, ["target_scan_id"]
        ),
        "recovered",
    )


def reconcile(calls: DataFrame, scans: DataFrame) -> DataFrame:
    """Return a reconciliation `state` for each copy attempted in `calls` and each extra target scan in `scans`.

    A copy that received an id is `confirmed`, `altered` if the stored request differs, or `absent`. A copy without an
    id is `recovered` if an unmatched scan has the same `request`, otherwise `not_created`. Any remaining scan is either
    `surplus` (a duplicate from a retry, listed under the first copy with that request) or `unknown`.
    """
    requests = _sent_requests(calls)
    target_digests = _with_digest(
        scans.selectExpr("id AS target_scan_id", "provided_values"), ["target_scan_id"]
    )
    answered = requests.filter("target_scan_id IS NOT NULL")
    unanswered = materialize(
        requests.join(answered, list(COPY_KEY), "left_anti"), "requests"
    )
    unmatched_scans = materialize(
        target_digests.join(answered, "target_scan_id", "left_anti"), "scans"
    )
    recovered = _match_unanswered_copies(unanswered, unmatched_scans)

    scan_lookup = target_digests.selectExpr("target_scan_id", "struct(digest) AS scan")
    first_copy_by_digest = requests.groupBy("digest").agg(
        F.min(struct(*COPY_KEY)).alias("sender")
    )
    extra_scans = skew_join(
        unmatched_scans.join(recovered, "target_scan_id", "left_anti"),
        first_copy_by_digest,
        "digest",
    )
    state_expr = "CASE WHEN scan IS NULL THEN 'absent' WHEN scan.digest = digest THEN 'confirmed' ELSE 'altered' END"
    results = (
        answered.join(scan_lookup, "target_scan_id", "left").selectExpr(
            *COPY_KEY, "target_scan_id", f"{state_expr} AS state"
        ),
        recovered.selectExpr(
            *COPY_KEY, "target_scan_id", "'recovered' AS state", "request"
        ),
        unanswered.join(recovered, list(COPY_KEY), "left_anti")
        .selectExpr(*COPY_KEY, "'not_created' AS state")
        .distinct(),
        extra_scans.selectExpr(
            "sender.*",
            "target_scan_id",
            "if(sender IS NULL, 'unknown', 'surplus') AS state",
        ),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
