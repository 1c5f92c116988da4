"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Identical texts are first deduplicated into one node. Nodes whose signatures match in a band share an LSH bucket, and
two nodes in a bucket get an edge if their exact weighted Jaccard similarity meets the threshold. Each connected
component is a cluster (a "class" in the output). Buckets are never capped, and their pairs are never enumerated:

1. Each node is compared with the centre of each of its buckets: the node with the most common shingles. This merges
   any number of near-identical copies in linear time.
2. If a bucket has only a few nodes outside its largest cluster, they are compared with all other members.
3. If it has many, as with templated pages, prefix filtering prunes the candidates using exact weight bounds. Two nodes
   can only be similar if they share one of their rarest shingles and their suffix weights allow enough overlap.

Comparisons run in tiles of bounded size, which emit only the edges that merge two clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfscan.llm.shingle_weights import shingle_vectors
from shelfscan.llm.tables import low_disk_usage, text_or_empty, unwrap_rows, wrap_rows
from shelfscan.llm.weighted_minhash import WeightedMinHashSampler, band_keys
from shelfscan.llm.words import (
    counts_to_offsets,
    slice_by_bytes,
    run_sums,
    salt_hashes,
    unpack,
)
from shelfscan.operators.graphs import connected_components
from shelfscan.operators.joins import skew_join
from shelfscan.operators.ranking import first_per_group
from shelfscan.operators.sizes import broadcast_if_small
from shelfscan.sources.scratch import materialize, materialize_result

# Approximate number of shingles on each side of a tile. The minimum node size bounds the number of pairs per tile.
TILE_SHINGLES = 200_000
_MIN_NODE_SIZE = 1500

# A bucket is considered large if it has more than this many nodes outside its largest cluster.
LARGE_BUCKET_THRESHOLD = 16

# Prevents rounding errors in the weights from dropping a pair whose similarity equals the threshold.
_ROUNDING_TOLERANCE = 1e-7

_MEMBER_COLUMNS = ("group", "node", "label", "size", "is_probe")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Shingles with a document frequency well below this fraction are treated as equally rare. Otherwise, a large
    # cluster of near duplicates would lower the weights of the very shingles it shares and go undetected.
    rare_share: float = 0.01
    # With 25 bands of 5 samples, the false negative rate at a similarity of 0.8 is 1 in 20,000.
    bands: int = 25
    samples_per_band: int = 5

    def __post_init__(self) -> None:
        if not _ROUNDING_TOLERANCE < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, got {self.threshold}"
            )


def _text_digest() -> Column:
    return unhex(substring(sha2(text_or_empty(), 512), 1, 32))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the first `row` of each and assigning it a `node` id."""
    order = [
        col("row.doc_id").asc_nulls_last(),
        col("row").dropFields("text").cast("string"),
    ]
    deduplicated = first_per_group(
        wrap_rows(docs, digest=_text_digest()), ["digest"], order
    )
    nodes = deduplicated.withColumns(
        {"node": monotonically_increasing_id(), "n_bytes": octet_length("row.text")}
    )
    return materialize(nodes, "texts")


def _with_buckets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    sampler = WeightedMinHashSampler(similarity.bands * similarity.samples_per_band)
    for batch in batches:
        (shingles, offsets), (weights, _) = unpack(
            batch["shingles"], np.uint64
        ), unpack(batch["weights"], np.float32)
        private_weights = batch["private"].to_numpy()
        # Collapse each node's private shingles into one unique feature. This does not affect any similarity.
        private_ids = salt_hashes(
            np.ones(len(batch), np.uint64), batch["node"].to_numpy()
        )
        buckets = []
        for start, end, private_id, private_weight in zip(
            offsets, offsets[1:], private_ids, private_weights
        ):
            features = np.append(shingles[start:end], private_id)
            values = np.append(weights[start:end], private_weight)
            buckets.append(
                band_keys(
                    sampler.sample(features[values > 0], values[values > 0]),
                    similarity.bands,
                )
            )
        totals = run_sums(weights.astype(np.float64), offsets) + private_weights
        node_sizes = np.maximum(np.diff(offsets), _MIN_NODE_SIZE)
        new_columns = {
            "total": totals,
            "size": node_sizes,
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("node", "shingles", "weights", "rarity")}
            | new_columns
        )


def _find_tile_edges(rows: list[dict], threshold: float) -> Iterator[tuple[int, int]]:
    """Compare a tile's probes with its targets, yielding only the label pairs needed to connect all similar nodes."""
    labels, totals = (
        np.array([row[name] for row in rows]) for name in ("label", "total")
    )
    shingles = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    weights = [
        np.frombuffer(row["weights"], np.float32).astype(np.float64) for row in rows
    ]
    targets = np.flatnonzero([row["is_target"] for row in rows])
    if not len(targets):
        return
    vocabulary, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    codes = np.split(codes, counts_to_offsets([len(part) for part in shingles])[1:-1])
    target_codes, target_weights = (
        np.concatenate([parts[index] for index in targets])
        for parts in (codes, weights)
    )
    target_starts = counts_to_offsets([len(codes[index]) for index in targets])[:-1]

    for probe in np.flatnonzero([row["is_probe"] for row in rows]):
        in_other_cluster = labels[targets] != labels[probe]
        if not in_other_cluster.any():
            continue
        dense_weights = np.zeros(len(vocabulary))
        dense_weights[codes[probe]] = weights[probe]
        overlaps = np.add.reduceat(
            np.minimum(dense_weights[target_codes], target_weights), target_starts
        )
        is_similar = overlaps >= threshold * (
            totals[probe] + totals[targets] - overlaps
        )
        matched_labels = np.unique(labels[targets[in_other_cluster & is_similar]])
        yield from ((int(labels[probe]), label) for label in matched_labels.tolist())
        labels[np.isin(labels, matched_labels)] = labels[probe]


def _find_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start:][:256].to_pylist()
    )
    edges = [
        edge
        for _, tile in groupby(rows, itemgetter("tile"))
        for edge in _find_tile_edges(list(tile), threshold)
    ]
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "label"]
    )


def _find_verified_edges(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between labels of similar `members` (`group`, `node`, `label`, `size`, `is_probe`) in each group.

    Each probe is compared with every member of its group. A group is split into a grid of tiles: each member is
    assigned to one grid column, and each probe also to one grid row.
    """
    grids = members.groupBy("group").agg(
        ceil(F.sum(when(col("is_probe"), col("size"))) / TILE_SHINGLES).alias("n_rows"),
        ceil(F.sum("size") / TILE_SHINGLES).alias("n_columns"),
    )
    row = pmod(xxhash64("node"), "n_rows")
    column = pmod(xxhash64("node"), "n_columns")

    def build_tile_key(row_index: Column, column_index: Column) -> Column:
        return struct("group", row_index.alias("row"), column_index.alias("column"))

    target_tiles = transform(
        sequence(lit(0), col("n_rows") - 1), lambda index: build_tile_key(index, column)
    )
    probe_tiles = transform(
        sequence(lit(0), col("n_columns") - 1), lambda index: build_tile_key(row, index)
    )
    tiles = when(col("is_probe"), array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    tiled = skew_join(members, grids.filter("n_rows > 0"), "group", "inner")
    tiled = tiled.join(vectors.select("node", "shingles", "weights", "total"), "node")
    tiled = tiled.withColumn("tile", explode(tiles)).select(
        *("tile", "label", "shingles", "weights", "total"),
        (col("is_probe") & (col("tile.row") == row)).alias("is_probe"),
        (col("tile.column") == column).alias("is_target"),
    )
    # Tile sizes vary by 100x. Range partitioning balances rows per task, while hash partitioning only balances tiles.
    partitioned = tiled.repartitionByRange("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        partial(_find_edges, threshold=threshold), "node bigint, label bigint"
    )


def _bucket_members(vectors: DataFrame) -> DataFrame:
    """Return the members of each bucket, excluding its `centre`."""
    members = vectors.select(
        "node", "size", "rarity", explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.min(struct("rarity", "node", "size")).alias("centre"), count("*")
    )
    joined = skew_join(
        members,
        centres.toDF("bucket", "centre", "count").filter("count > 1"),
        "bucket",
        "inner",
    )
    return materialize(
        joined.filter("node != centre.node").select("bucket", "node", "size", "centre"),
        "members",
    )


def _group_by_centre(members: DataFrame) -> DataFrame:
    """Build one comparison group per centre, with the centre as its probe."""
    nodes = members.selectExpr(
        "centre.node AS group",
        "stack(2, node, size, centre.node, centre.size) AS (node, size)",
    )
    return nodes.distinct().selectExpr("*", "node AS label", "node = group AS is_probe")


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep groups with multiple labels, marking the `n_probes` nodes outside the largest cluster as probes."""
    sizes = members.groupBy("group", "label").count()
    largest = F.max(struct("count", "label"))["label"]
    n_probes = F.sum("count") - F.max("count")
    groups = (
        sizes.groupBy("group")
        .agg(largest.alias("largest"), n_probes.alias("n_probes"))
        .filter("n_probes > 0")
    )
    return skew_join(members, groups, "group", "inner").selectExpr(
        "* EXCEPT (largest)", "label != largest AS is_probe"
    )


def _generate_prefix_shingles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each node's prefix shingles as `group` keys: those that could be the rarest it shares with a match.

    The overlap is then at most the suffix weight from that shingle on, which gives an upper bound (`heaviest`) on the
    match's total weight. That total must also be at least `threshold` times the node's own, so few shingles qualify.
    """
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["shingles"])
    ):
        (shingles, offsets), (weights, _) = unpack(chunk["shingles"], np.int64), unpack(
            chunk["weights"], np.float32
        )
        row_indexes = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        totals = chunk["total"].to_numpy()[row_indexes]
        prefix_sums = np.append(0, np.cumsum(weights, dtype=np.float64))
        max_totals = (prefix_sums[offsets[row_indexes + 1]] - prefix_sums[:-1]) * (
            1 + threshold
        ) / threshold - totals
        prefix_indexes = np.flatnonzero(max_totals >= threshold * totals)
        columns = {
            name: chunk[name].take(row_indexes[prefix_indexes])
            for name in ("node", "label", "size", "total")
        }
        yield pa.record_batch(
            columns
            | {
                "group": shingles[prefix_indexes],
                "heaviest": max_totals[prefix_indexes],
            }
        )


def _regroup_by_rare_shingles(
    large_buckets: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Regroup large buckets by prefix shingle. Any two similar nodes with different labels still share a group."""
    nodes = vectors.join(large_buckets.select("node", "label").distinct(), "node")
    schema = "node bigint, label bigint, size bigint, total double, group bigint, heaviest double"
    nodes = nodes.select("node", "label", "size", "total", "shingles", "weights")
    postings = materialize(
        nodes.mapInArrow(
            partial(_generate_prefix_shingles, threshold=threshold), schema
        ),
        "prefixes",
    )

    # A node can only be the lower-weight side of a pair if its total is within its own upper bound.
    is_light = col("total") <= col("heaviest")
    bounds = (
        postings.filter(is_light)
        .groupBy("group")
        .agg(F.min("total"), F.max("heaviest"))
    )
    postings = skew_join(
        postings, bounds.toDF("group", "least_total", "most_room"), "group", "inner"
    )
    eligible = postings.filter("least_total <= heaviest AND total <= most_room")
    # Materialize, or the label count would reuse the join's partitioning and process a common shingle in one task.
    eligible = materialize(
        eligible.select("group", "node", "label", "size", is_light.alias("is_light")),
        "prefixes",
    )
    postings = materialize(_find_unresolved_groups(eligible), "groups")

    # Shingles from the same passage occur in the same nodes, so deduplicate the groups to compare those nodes once.
    fingerprint = bit_xor(xxhash64("node", "is_light"))
    n_light = count_if("is_light")
    groups = postings.groupBy("group").agg(
        fingerprint.alias("name"), n_light.alias("n_light")
    )
    unique_groups = groups.groupBy("name", "n_light").agg(F.min("group").alias("group"))
    is_probe = expr("if(n_light < n_probes, is_light, is_probe)")
    return (
        skew_join(postings, unique_groups, "group", "inner")
        .withColumn("is_probe", is_probe)
        .select(*_MEMBER_COLUMNS)
    )


def _build_candidate_groups(
    members: DataFrame, labels: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Build groups covering every pair of nodes that share a bucket, have different labels and could be similar."""
    labelled = members.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    buckets = materialize(
        _find_unresolved_groups(
            labelled.selectExpr("bucket AS group", "node", "size", "label")
        ),
        "groups",
    )
    is_large = col("n_probes") > LARGE_BUCKET_THRESHOLD
    small_buckets = buckets.filter(~is_large).select(*_MEMBER_COLUMNS)
    large_buckets = buckets.filter(is_large)
    if large_buckets.isEmpty():
        return small_buckets
    return small_buckets.union(
        materialize(
            _regroup_by_rare_shingles(large_buckets, vectors, threshold), "groups"
        )
    )


def _find_duplicate_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every `node` except the first in each cluster, with its `class_id`."""
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    node_texts = texts.select("node", "row.text", "n_bytes")
    vectors = shingle_vectors(
        node_texts, similarity.shingle_words, similarity.rare_share, threshold
    )
    schema = "node long, shingles binary, weights binary, rarity double, total double, size long, buckets array<long>"
    vectors = materialize(vectors, "vectors").mapInArrow(
        partial(_with_buckets, similarity=similarity), schema
    )
    vectors = materialize(vectors, "buckets")

    members = _bucket_members(vectors)
    edges = _find_verified_edges(
        materialize(_group_by_centre(members), "groups"), vectors, threshold
    )
    labels = materialize(connected_components(edges).toDF("node", "label"), "labels")
    edges = _find_verified_edges(
        _build_candidate_groups(members, labels, vectors, threshold), vectors, threshold
    )
    components = connected_components(edges.unionByName(labels.filter("node != label")))

    ranked = texts.select(
        "node", struct(isnull("row.doc_id"), "row.doc_id", "digest").alias("rank")
    )
    clustered = materialize(components.join(ranked, "node"), "components")
    representatives = clustered.groupBy("component").agg(F.min("rank").alias("first"))
    duplicates = skew_join(clustered, representatives, "component", "inner").filter(
        "rank.digest != first.digest"
    )
    return duplicates.select("node", col("first.doc_id").alias("class_id"))


def _get_texts_and_duplicates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    with low_disk_usage(docs.sparkSession):
        texts = _distinct_texts(docs)
        duplicates = materialize_result(
            docs.sparkSession,
            lambda: _find_duplicate_nodes(texts, similarity),
            "superseded",
        )
    return texts, broadcast_if_small(duplicates)


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its `class_id` (the lowest id in its cluster) and an `is_duplicate` flag.

    The document with the lowest id is not a duplicate. Null ids rank last, and identical rows get the same result.
    Words are compared with ASCII letters lowercased. A text shorter than a shingle counts as one shingle, so all texts
    with no words, including null, form one cluster. Very long texts are compared on all of their shingles, which takes
    about 30 times the text's size in one task's memory. Empty input gives empty output, and other columns are dropped.
    """

    def assign_class_ids() -> DataFrame:
        texts, duplicates = _get_texts_and_duplicates(docs, similarity)
        flagged = texts.join(
            duplicates.withColumn("superseded", lit(True)), "node", "left"
        )
        return flagged.selectExpr(
            "digest", "if(superseded, class_id, row.doc_id) AS class_id", "superseded"
        )

    class_ids = materialize_result(docs.sparkSession, assign_class_ids, "classes")
    joined = docs.select("doc_id", _text_digest().alias("digest")).join(
        class_ids, "digest", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "class_id",
        "superseded IS NOT NULL OR NOT doc_id <=> class_id AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row with the lowest id per `near_duplicate_classes` cluster, even if rows or ids are duplicated."""
    texts, duplicates = _get_texts_and_duplicates(docs, similarity)
    return unwrap_rows(texts.join(duplicates, "node", "left_anti"))
