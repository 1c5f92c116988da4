"""Operators for scan image files. Image bytes dominate the data, so only ids or digests are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    when,
)

from shelfscan.operators.joins import skew_join
from shelfscan.operators.pruning import prune_by_id_ranges
from shelfscan.operators.ranking import with_ordinal
from shelfscan.operators.sizes import BROADCAST_BYTES, broadcast_size, fits_broadcast
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize, materialize_sequentially

# Maximum slice size when a list of requested files is too large to broadcast at once.
SLICE_BYTES = BROADCAST_BYTES

_DIGEST_COLUMNS = ("file_id", "original_filename", "byte_count", "sha256")


def file_links(instance: Instance) -> DataFrame:
    """Return one row per existing scan and linked file, keeping the minimum file type among duplicate links."""
    links = instance.scan_files.filter("file_id IS NOT NULL")
    valid_links = links.join(
        instance.scans.selectExpr("id AS scan_id"), "scan_id", "left_semi"
    )
    return valid_links.groupBy("scan_id", "file_id").agg(
        F.min("file_type").alias("type")
    )


def file_lists(instance: Instance) -> DataFrame:
    """Return each scan with a `files` array of (id, type) sorted by id, which is empty if the scan has no files."""
    files_by_scan = (
        file_links(instance)
        .groupBy("scan_id")
        .agg(expr("sort_array(collect_list(struct(file_id, type))) files"))
    )
    scans = instance.scans.selectExpr("id AS scan_id").join(
        files_by_scan, "scan_id", "left"
    )
    filled = scans.withColumn("files", coalesce("files", array()))
    return filled.selectExpr("*", "bigint(size(files)) AS file_count")


def file_uses(instance: Instance) -> DataFrame:
    """Return each stored file's `status`: `kept` if an existing scan links to it, else `scan_gone` or `never_linked`."""
    links = instance.scan_files.join(
        instance.scans.selectExpr("id AS scan_id", "true AS exists"), "scan_id", "left"
    )
    statuses = links.groupBy("file_id").agg(
        expr("if(bool_or(exists), 'kept', 'scan_gone') AS status")
    )
    return (
        instance.image_files.select("file_id")
        .join(statuses, "file_id", "left")
        .fillna("never_linked", ["status"])
    )


def file_availability(image_files: DataFrame) -> DataFrame:
    """Return each `file_id` in a file store with an `available` flag that is true if its content is not null.

    Filtering for null content lets Parquet use null-count statistics to skip row groups without nulls.
    Evaluating the flag on each row would read all image content.
    """
    unreadable = image_files.filter("content IS NULL").selectExpr(
        "file_id", "true AS unreadable"
    )
    flagged = image_files.select("file_id").join(unreadable, "file_id", "left")
    return flagged.selectExpr("file_id", "unreadable IS NULL AS available")


def with_availability(links: DataFrame, image_files: DataFrame) -> DataFrame:
    """Add `available`: true if the file has content, false if it has none, and null if it is not in the store."""
    return skew_join(links, file_availability(image_files), "file_id")


def _stored_in(image_files: DataFrame) -> Column:
    return col("_metadata.file_path") if image_files.inputFiles() else lit("")


def _split_for_broadcast(
    numbered: DataFrame, first: int, last: int
) -> Iterator[DataFrame]:
    """Recursively split the rows with `_place` from `first` to `last` into slices small enough to broadcast."""
    slice_df = numbered.filter(col("_place").between(first, last))
    size_bytes = broadcast_size(slice_df.drop("_place", "_stored_in"))
    if size_bytes <= SLICE_BYTES or first == last:
        yield slice_df
        return
    rows_per_slice = max(int(0.9 * SLICE_BYTES / size_bytes * (last - first + 1)), 1)
    for start in range(first, last + 1, rows_per_slice):
        yield from _split_for_broadcast(
            numbered, start, min(start + rows_per_slice - 1, last)
        )


def plan_image_broadcasts(
    requested: DataFrame, image_files: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (pruned file store, rows to broadcast) pairs for the materialized table `requested`.

    Broadcasting the requested rows avoids shuffling images. A large table is first joined to the store's ids to
    find each image's Parquet file, then split into slices that each read only the files they need.
    """
    if fits_broadcast(requested):
        yield prune_by_id_ranges(image_files, requested.select("file_id")), broadcast(
            requested
        )
        return
    file_path = _stored_in(image_files)
    locations = image_files.select("file_id", file_path.alias("_stored_in"))
    located = materialize(requested.join(locations, "file_id"), "routes")
    numbered = with_ordinal(
        located, "_place", ["_stored_in", "file_id", *requested.drop("file_id").columns]
    )
    # Materialize in `_place` order so that Parquet can skip the rows of other slices.
    numbered = materialize(numbered, "routes")
    for slice_df in _split_for_broadcast(numbered, 1, numbered.count()):
        slice_files = image_files.filter(
            file_path.between(
                *slice_df.select(F.min("_stored_in"), F.max("_stored_in")).first()
            )
        )
        yield prune_by_id_ranges(slice_files, slice_df.select("file_id")), broadcast(
            slice_df.select(*requested.columns)
        )


def with_content(requested: DataFrame, image_files: DataFrame) -> Iterator[DataFrame]:
    """Inner join `requested` to the store to add file name and `content`, yielding slices to write sequentially."""
    return (
        images.join(broadcast_df, "file_id")
        for images, broadcast_df in plan_image_broadcasts(requested, image_files)
    )


def with_digest(images: DataFrame) -> DataFrame:
    """Compute `byte_count` and `sha256` from `content`. Both are null if the content is null."""
    return images.withColumns(
        {
            "byte_count": expr("bigint(octet_length(content))"),
            "sha256": sha2("content", 256),
        }
    )


def file_index(file_store: DataFrame) -> DataFrame:
    """Return the name, `byte_count`, `sha256` and Parquet file path (`stored_in`) of each indexed image."""
    return file_store.select(
        *_DIGEST_COLUMNS, _stored_in(file_store).alias("stored_in")
    ).filter("sha256 IS NOT NULL")


def _unindexed_files(file_store: DataFrame) -> DataFrame:
    """Return rows with no digest (from another writer, or without content). Parquet skips fully indexed row groups."""
    return file_store.filter("sha256 IS NULL")


def _all_digests(file_store: DataFrame) -> DataFrame:
    return (
        file_index(file_store)
        .select(*_DIGEST_COLUMNS)
        .union(with_digest(_unindexed_files(file_store)).select(*_DIGEST_COLUMNS))
    )


def file_sizes(file_store: DataFrame) -> DataFrame:
    """Return each `file_id` with its `byte_count`, or null if it has no content. Only unindexed images are read."""
    return _all_digests(file_store).select("file_id", "byte_count")


def content_digests(file_store: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Look up `original_filename`, `byte_count` and `sha256` for a materialized table of distinct `file_id` values.

    Values come from the index. For unindexed files, the ids are broadcast so that only requested images are hashed.
    """
    pruned = prune_by_id_ranges(file_store, file_ids)
    indexed = (
        file_index(pruned)
        .join(file_ids, "file_id", "left_semi")
        .select(*_DIGEST_COLUMNS)
    )
    if _unindexed_files(pruned).isEmpty():
        return indexed
    hashed = (
        with_digest(images).select(*_DIGEST_COLUMNS)
        for images in with_content(file_ids, _unindexed_files(file_store))
    )
    return indexed.union(materialize_sequentially(hashed, "digests"))


def verify_image_checksums(file_store: DataFrame) -> DataFrame:
    """Recompute each image's checksum and return its `status` and Parquet file path (`stored_in`).

    Indexed images are `intact` or `damaged`. The rest are `unindexed`, or `unreadable` if they have no content.
    """
    actual_checksum = sha2("content", 256)
    checksum_status = when(actual_checksum == col("sha256"), "intact").otherwise(
        "damaged"
    )
    status = (
        when(isnotnull("sha256"), checksum_status)
        .when(isnull("content"), "unreadable")
        .otherwise("unindexed")
    )
    return file_store.select(
        "file_id", status.alias("status"), _stored_in(file_store).alias("stored_in")
    )


def find_duplicate_images(file_store: DataFrame) -> DataFrame:
    """Return the file count, lowest file id and redundant bytes for each image stored under multiple ids."""
    by_digest = (
        _all_digests(file_store)
        .filter("sha256 IS NOT NULL")
        .groupBy("sha256", "byte_count")
    )
    counts = by_digest.agg(
        count("*").alias("file_count"), F.min("file_id").alias("first_file_id")
    )
    return counts.filter("file_count > 1").selectExpr(
        "*", "(file_count - 1) * byte_count AS spare_bytes"
    )


def scan_images(instance: Instance) -> DataFrame:
    """Return `scan_id`, `byte_count` and the SHA-256 content `digest` for each available file of each scan."""
    links = materialize(file_links(instance).drop("type"), "links")
    digests = content_digests(
        instance.file_store, materialize(links.select("file_id").distinct(), "file_ids")
    )
    available = digests.filter("byte_count IS NOT NULL").selectExpr(
        "file_id", "byte_count", "unhex(sha256) AS digest"
    )
    return links.join(available, "file_id").drop("file_id")
