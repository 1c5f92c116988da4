"""Pack tokenized documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length. Its pieces are randomly assigned to groups of bounded size,
which requires a single shuffle. Each group is then packed independently using first-fit decreasing bin packing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    inline,
    lit,
    octet_length,
    rpad,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscan.llm.tables import (
    broadcast_by_value,
    shuffle_partition_count,
    text_or_empty,
)
from shelfscan.llm.tokens import TextEncoder
from shelfscan.llm.words import (
    counts_to_offsets,
    pack,
    positions_in_runs,
    slice_by_bytes,
    salt_hashes,
    unpack,
)

# Tokenization batch size, in bytes of text.
_ENCODING_BYTES = 8 * 2**20

# Per-row overhead added to the text size, so that a group of empty texts is also bounded.
_ROW_BYTES = 64

# A group that exceeds its target size by this factor is packed in chunks.
_GROUP_SLACK = 4

_PIECE_SCHEMA = "group bigint, lot bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"
_PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int32(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id (also used for padding), and target bytes of text per group.

    Larger groups need less padding. Changing `seed` changes the group assignment.
    """

    sequence_length: int = 1024
    end_id: int = 0
    group_bytes: int = 8 * 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.sequence_length < 1
            or self.group_bytes < 1
            or not 0 <= self.end_id < 2**32
        ):
            raise ValueError(
                f"the sizes must be positive and the end id an unsigned 32-bit number, got {self}"
            )


class TournamentTree:
    """Binary tree over equal-capacity bins, where each node stores the maximum free space of any bin in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and the item's offset in that bin."""
        free, node = self._room, 1
        if size > free[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (free[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= size
        while (node := node // 2) and free[node] != (
            max_free := max(free[2 * node], free[2 * node + 1])
        ):
            free[node] = max_free
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within the bin. Equal-sized items are placed in input order."""
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        [tree.place(size) for size in sizes[order].tolist()], (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def _count_prior_occurrences(hashes: np.ndarray, seen: Counter) -> np.ndarray:
    """Count earlier occurrences of each row hash. Duplicate rows are interchangeable, so read order does not matter."""
    counts = []
    for row_hash in hashes.tolist():
        counts.append(seen[row_hash])
        seen[row_hash] += 1
    return np.array(counts)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    packing: PackingConfig,
    id_type: type,
    n_groups: int,
) -> Iterator[pa.RecordBatch]:
    seen, length = Counter(), packing.sequence_length
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _ENCODING_BYTES)
    ):
        ids, offsets = encoder.value.encode(rows["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], packing.end_id)
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // length)
        row_idx = np.repeat(np.arange(len(rows)), n_pieces)
        starts = positions_in_runs(n_pieces) * length
        hashes = rows["hash"].to_numpy().view(np.uint64)
        keys = salt_hashes(
            salt_hashes(hashes, _count_prior_occurrences(hashes, seen))[row_idx], starts
        ).view(np.int64)
        yield pa.record_batch(
            {
                "group": keys % n_groups,
                "lot": keys,
                "doc_id": rows["doc_id"].take(row_idx),
                "start": starts,
                "doc_tokens": sizes[row_idx],
                "ids": pack(
                    ids, counts_to_offsets(np.minimum(sizes[row_idx] - starts, length))
                ),
            }
        )


def _build_sequences(
    pieces: pa.Table, first_id: int, length: int, id_type: type
) -> pa.RecordBatch:
    pieces = pieces.sort_by("lot")
    sizes = np.diff(unpack(pieces["ids"], id_type)[1])
    bins, offsets = first_fit_decreasing(sizes, length)
    # Number sequences by the random key (`lot`) of their first piece, so their order is unrelated to their contents.
    sequence_idx = np.argsort(bins[offsets == 0])[bins]
    order = np.lexsort((offsets, sequence_idx))
    pieces = (
        pieces.append_column("length", [sizes])
        .append_column("offset", [offsets])
        .take(order)
        .combine_chunks()
    )
    bounds, (ids, starts) = counts_to_offsets(np.bincount(sequence_idx)), unpack(
        pieces["ids"], id_type
    )
    piece_lists = pa.ListArray.from_arrays(
        bounds, pieces.select(_PIECE_TYPE.names).to_struct_array().combine_chunks()
    )
    sequence_ids = first_id + np.arange(len(piece_lists))
    packed = pack(ids.astype("<u4"), starts[bounds])
    return pa.record_batch(
        [sequence_ids, np.diff(starts[bounds]), packed, piece_lists], _SEQUENCE_SCHEMA
    )


def _chunk_by_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pad_ids(packing: PackingConfig) -> Column:
    is_power_of_two = bit_count("n_tokens") == 1
    padding = lit(packing.end_id.to_bytes(4, "little"))
    return when(is_power_of_two, col("ids")).otherwise(
        rpad("ids", 4 * packing.sequence_length, padding)
    )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and return one row per packed sequence.

    Each row has a unique `sequence_id`, `n_tokens`, and `ids` encoded as little-endian unsigned 32-bit integers. `ids`
    is padded to the full length with `end_id`, unless `n_tokens` is a power of two, which can be batched unpadded.
    Each entry in `pieces` gives its `offset` in the sequence, its `length`, its `start` within document `doc_id`, and
    that document's total `doc_tokens`. Every token belongs to exactly one piece.

    A null or empty text produces only `end_id`, and a null `doc_id` stays null. A very long text is tokenized by one
    task, using roughly 30 times its size in memory, and its pieces are spread across tasks. Duplicate rows are packed
    once per occurrence, in different groups. Without duplicates, the result is independent of input partitioning.
    Empty input produces no sequences, and other columns are ignored. Only the calling machine needs the tokenizer file.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    id_type = np.uint16 if max(encoder.last_id, packing.end_id) < 2**16 else np.uint32
    n_bytes = (
        docs.select(
            F.sum(octet_length(text_or_empty()).cast("bigint") + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    n_groups = math.ceil(n_bytes / packing.group_bytes)
    n_tasks = shuffle_partition_count(spark, n_bytes, n_groups)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << 32
        for pieces in _chunk_by_bytes(batches, _GROUP_SLACK * packing.group_bytes):
            yield (
                sequences := _build_sequences(
                    pieces, next_id, packing.sequence_length, id_type
                )
            )
            next_id += len(sequences)

    row_hash = xxhash64(lit(packing.seed), "doc_id", "text").alias("hash")
    encoder_bc = broadcast_by_value(spark, encoder)
    tokenize = partial(
        _tokenize_and_split,
        encoder=encoder_bc,
        packing=packing,
        id_type=id_type,
        n_groups=n_groups,
    )
    pieces = docs.select(col("doc_id").cast("bigint"), "text", row_hash).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )
    partitioned = pieces.withColumn(
        "task", (col("group") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    sequences = partitioned.groupBy("group", "task").applyInArrow(
        pack_group, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.withColumn("ids", _pad_ids(packing))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, with its `sequence_id` and its slice of `ids`."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids", expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )
