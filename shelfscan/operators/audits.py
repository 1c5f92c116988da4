"""Audits of past copies against their source scans. `pairs` holds the source-to-target mappings of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_keys,
    transform_values,
)

from shelfscan.functions.json_values import to_exact_json, unescape_keys, json_equals
from shelfscan.functions.payloads import (
    COPY_MODES,
    is_dropped,
    is_kept,
    with_request_body,
)
from shelfscan.operators.comparison import build_sides, build_and_join_sides
from shelfscan.operators.files import scan_images
from shelfscan.operators.graphs import trace_to_roots
from shelfscan.operators.joins import skew_join
from shelfscan.operators.mappings import PAIR_COLUMNS
from shelfscan.operators.overlap import set_overlap
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize


def _request_members(instance: Instance) -> DataFrame:
    """Return each scan's request body as `members`, a map of key to JSON text (null if there is no body)."""
    bodies = with_request_body(instance.scans)
    members = transform_values("body", lambda _, value: to_exact_json(value))
    return bodies.select(col("id").alias("scan_id"), members.alias("members"))


def audit_payloads(
    pairs: DataFrame, runs: DataFrame, source: Instance, target: Instance
) -> DataFrame:
    """Report leaked, lost and changed keys and validate the store for each pair where both scans have a request."""
    run_settings = runs.filter(col("copy_mode").isin(*COPY_MODES)).select(
        "run_id", "copy_mode", "target_store_id"
    )
    joined = (
        build_and_join_sides(pairs, source, target, _request_members)
        .dropna()
        .join(run_settings, "run_id")
    )
    mode = col("copy_mode")
    original = col("source_members")
    copied = col("target_members")
    expected_keys = F.filter(map_keys(original), lambda key: is_kept(key, mode))
    store_ok = json_equals(copied["store"], col("target_store_id").cast("string"))
    return joined.select(
        *PAIR_COLUMNS,
        unescape_keys(
            F.filter(map_keys(copied), lambda key: is_dropped(key, mode))
        ).alias("leaked_keys"),
        unescape_keys(array_except(expected_keys, map_keys(copied))).alias("lost_keys"),
        unescape_keys(
            F.filter(
                expected_keys, lambda key: ~json_equals(original[key], copied[key])
            )
        ).alias("changed_keys"),
        coalesce(store_ok, lit(False)).alias("store_ok"),
    )


def audit_images(pairs: DataFrame, source: Instance, target: Instance) -> DataFrame:
    """Count distinct images per pair of existing scans: on each side, source-only (lost) and target-only (foreign)."""

    def get_image_digests(instance: Instance) -> DataFrame:
        scans = instance.scans.selectExpr("id AS scan_id", "binary(NULL) AS item")
        return scans.union(scan_images(instance).select("scan_id", "digest"))

    return set_overlap(
        pairs, *build_sides(pairs, source, target, get_image_digests)
    ).selectExpr(
        *PAIR_COLUMNS,
        "shared + only_source AS source_images",
        "shared + only_target AS target_images",
        "only_source AS lost_images",
        "only_target AS foreign_images",
        "shared > 0 AND only_source = 0 AND only_target = 0 AS intact",
    )


def _image_set_fingerprints(instance: Instance) -> DataFrame:
    """Compute `image_count` and a `fingerprint` for each scan with images. Equal image sets get equal fingerprints.

    The fingerprint XORs 240 bits of each distinct digest. XOR is order-independent, so no per-scan list is collected.
    """
    images = (
        scan_images(instance)
        .filter("byte_count > 0")
        .select("scan_id", "digest")
        .distinct()
    )
    xor_chunks = (
        expr(f"bit_xor(bigint(conv(substr(hex(digest), {start}, 15), 16, 10)))")
        for start in (1, 16, 31, 46)
    )
    fingerprints = images.groupBy("scan_id").agg(
        count("*").alias("image_count"), array(*xor_chunks).alias("fingerprint")
    )
    return fingerprints.join(
        instance.scans.selectExpr("id AS scan_id", "store_id", "created_at"), "scan_id"
    )


def find_unrecorded_copies(instance: Instance, mapping_lines: DataFrame) -> DataFrame:
    """Find scans that duplicate an earlier scan's images under different file ids but are not a mapping target."""
    fingerprints = materialize(_image_set_fingerprints(instance), "image_sets")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("scan_id").alias("origin_scan_id"), count("*").alias("group_size")
    )
    candidates = (
        skew_join(fingerprints, groups.filter("group_size > 1"), "fingerprint", "inner")
        .filter("scan_id != origin_scan_id")
        .join(
            mapping_lines.selectExpr("target_scan_id AS scan_id").distinct(),
            "scan_id",
            "left_anti",
        )
    )
    links = instance.scan_files.select("scan_id", "file_id")
    origin_links = links.toDF("origin_scan_id", "file_id")
    shared_files = candidates.join(links, "scan_id").join(
        origin_links, ["origin_scan_id", "file_id"], "left_semi"
    )
    return candidates.join(
        shared_files.select("scan_id").distinct(), "scan_id", "left_anti"
    ).select(
        "scan_id",
        "origin_scan_id",
        "store_id",
        "created_at",
        "image_count",
        "group_size",
    )


def trace_copy_lineage(pairs: DataFrame) -> DataFrame:
    """Return each copy with its parent (the lowest source scan id) and the root scan of its lineage."""
    edges = pairs.filter("source_scan_id != target_scan_id")
    parents = edges.groupBy(col("target_scan_id").alias("node")).agg(
        F.min("source_scan_id").alias("parent")
    )
    return trace_to_roots(parents).selectExpr(
        "node AS scan_id",
        "parent AS parent_scan_id",
        "root AS root_scan_id",
        "depth",
        "root IS NULL AS in_cycle",
    )
