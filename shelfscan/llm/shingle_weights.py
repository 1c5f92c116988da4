"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many shingles as words, too many for one row each, so texts are processed in blocks. Each block's
distinct shingle hashes and counts are packed and shuffled by hash range. Each range sums the counts and returns the
document frequencies greater than one to each block. A shingle therefore costs at most one entry per block, however
frequent it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscan.llm.tables import shuffle_partition_count
from shelfscan.llm.words import (
    Words,
    counts_to_offsets,
    pack,
    positions_in_runs,
    slice_by_bytes,
    run_sums,
    span_hashes,
    unpack,
)
from shelfscan.sources.scratch import materialize

# Bytes of input text per block and per shingle hash range. Both bound task memory.
BLOCK_BYTES = 8 * 2**20
RANGE_BYTES = 4 * 2**20

_COUNTS_SCHEMA = "hash_range bigint, block bigint, shingles binary, counts binary"
_VECTORS_SCHEMA = pa.schema(
    {"node": pa.int64(), "shingles": pa.binary(), "weights": pa.binary()}
    | {"private": pa.float64(), "rarity": pa.float64()}
)


def _term_frequencies(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their counts, and the per-text offsets.

    A text with fewer than `width` words is a single shingle.
    """
    words = Words.of(texts, fold_case=True)
    counts = np.maximum(words.counts - width + 1, 1)
    starts = np.repeat(words.offsets[:-1], counts) + positions_in_runs(counts)
    shingles = span_hashes(
        words.hashes(),
        starts,
        np.minimum(starts + width, np.repeat(words.offsets[1:], counts)),
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )


def _count_block_shingles(
    batches: Iterator[pa.RecordBatch], width: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks):
            texts = batch["text"].filter(blocks == block)
            shingle_arrays = [
                _term_frequencies(texts[row_slice], width)[0]
                for row_slice in slice_by_bytes(texts)
            ]
            shingles, counts = np.unique(
                np.concatenate(shingle_arrays), return_counts=True
            )
            range_ids = (
                (shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            ).view(np.int64)
            range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
            offsets = np.append(range_starts, len(shingles))
            packed = {
                "shingles": pack(shingles, offsets),
                "counts": pack(counts.astype(np.float32), offsets),
            }
            yield pa.record_batch(
                {
                    "hash_range": range_ids[range_starts],
                    "block": np.full(len(range_starts), block),
                    **packed,
                }
            )


def _aggregate_document_frequencies(asked: pa.Table) -> pa.Table:
    """Replace per-block counts with corpus-wide document frequencies, dropping shingles found in only one text."""
    shingles, offsets = unpack(asked["shingles"], np.uint64)
    codes, _ = pd.factorize(shingles)
    frequencies = np.bincount(codes, unpack(asked["counts"], np.float32)[0]).astype(
        np.float32
    )[codes]
    is_shared = frequencies > 1
    sizes = run_sums(is_shared, offsets)
    result = asked.select(["hash_range", "block"])
    result = result.append_column(
        "shingles", pack(shingles[is_shared], counts_to_offsets(sizes))
    )
    return result.append_column(
        "counts", pack(frequencies[is_shared], counts_to_offsets(sizes))
    ).filter(sizes > 0)


def _compute_block_weights(
    block: pa.Table,
    doc_frequencies: pa.Table,
    width: int,
    n_texts: int,
    smoothing: float,
    min_shared: float,
) -> pa.Table:
    vocabulary, first_indices = np.unique(
        unpack(doc_frequencies["shingles"], np.uint64)[0], return_index=True
    )
    frequencies = unpack(doc_frequencies["counts"], np.float32)[0][first_indices]
    frequency_order = np.argsort(frequencies, kind="stable")
    # Append a default frequency of 1 for shingles missing from the lookup, which resolve to index -1.
    vocabulary = vocabulary[frequency_order]
    frequencies = np.append(frequencies[frequency_order], 1)
    idf = 1 + np.log((n_texts + smoothing) / (frequencies + smoothing))
    index = pd.Index(vocabulary)
    vectors = []
    for row_slice in slice_by_bytes(block["text"]):
        shingles, counts, offsets = _term_frequencies(block["text"][row_slice], width)
        shingle_ids = index.get_indexer(shingles)
        weights, is_shared = (counts * idf[shingle_ids]).astype(
            np.float32
        ), shingle_ids >= 0
        total_weight, private_weight = (
            run_sums(values.astype(np.float64), offsets)
            for values in (weights, weights * ~is_shared)
        )
        n_shared = run_sums(is_shared, offsets)
        sorted_indices = np.flatnonzero(is_shared)[
            np.argsort(
                np.repeat(np.arange(len(total_weight)), n_shared) << 32
                | shingle_ids[is_shared]
            )
        ]
        packed = [
            pack(values[sorted_indices], counts_to_offsets(n_shared))
            for values in (shingles, weights)
        ]
        nodes = block["node"][row_slice].combine_chunks()
        rarity = total_weight / run_sums(counts, offsets)
        rows = pa.record_batch(
            [nodes, *packed, private_weight, rarity], _VECTORS_SCHEMA
        )
        vectors.append(
            rows.filter(total_weight - private_weight >= min_shared * total_weight)
        )
    return pa.Table.from_batches(vectors, _VECTORS_SCHEMA)


def shingle_vectors(
    texts: DataFrame, width: int, smoothing_fraction: float, min_shared: float
) -> DataFrame:
    """Compute TF-IDF shingle vectors for materialized `texts` (`node`, `text`, `n_bytes`), numbered in storage order.

    A shingle's weight is tf * (1 + ln((n + s) / (df + s))), for n texts and s = max(`smoothing_fraction` * n, 1).
    Shingles unique to one text can never match, so a vector stores only their total weight, as `private`. The shared
    `shingles` (packed uint64) and their `weights` (packed float32) are sorted by ascending document frequency, in the
    same order for all texts. `rarity` is a text's mean weight per shingle. Texts that share less than `min_shared` of
    their weight with the rest of the corpus cannot reach that similarity with any text and are filtered out.
    """
    n_texts, n_bytes, max_node = texts.select(
        count("*"), F.sum("n_bytes"), F.max("node")
    ).first()
    n_bytes = n_bytes or 1
    n_partitions = ((max_node or 0) >> 33) + 1
    n_ranges = math.ceil(n_bytes / RANGE_BYTES)
    texts_per_block = max(BLOCK_BYTES * n_texts // n_bytes, 1)
    n_tasks = shuffle_partition_count(texts.sparkSession, n_bytes, n_ranges)

    def group_round_robin(rows: DataFrame, key: str) -> GroupedData:
        with_task = rows.withColumn("task", (col(key) % n_tasks).cast("int"))
        return with_task.repartitionById(n_tasks, "task").groupBy(key, "task")

    # A node id encodes its partition id above the lower 33 bits. Block ids are interleaved across partitions.
    block_expr = f"shiftright(node, 33) + {n_partitions} * (node % {2**33} div {texts_per_block}) AS block"
    blocks = texts.selectExpr(block_expr, "node", "text")
    counts = blocks.mapInArrow(
        partial(_count_block_shingles, width=width, ranges=n_ranges), _COUNTS_SCHEMA
    )
    # Materialize so that the shingle shuffle is cleaned up before the text shuffle starts.
    doc_frequencies = materialize(
        group_round_robin(counts, "hash_range").applyInArrow(
            _aggregate_document_frequencies, _COUNTS_SCHEMA
        ),
        "frequencies",
    )

    def compute_weights(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _compute_block_weights(
            block,
            frequencies,
            width,
            n_texts,
            max(smoothing_fraction * n_texts, 1),
            min_shared,
        )

    cogrouped = group_round_robin(blocks, "block").cogroup(
        group_round_robin(doc_frequencies, "block")
    )
    return cogrouped.applyInArrow(compute_weights, from_arrow_schema(_VECTORS_SCHEMA))
