"""Cross-document passage deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary follows every word whose hash is the minimum in
some sliding window of words. Boundaries depend only on the surrounding text, so an insertion shifts only the nearest
ones. A chunk extends from one boundary to the first boundary that satisfies the minimum length. Chunks overlap, with
one starting at every boundary: with back-to-back chunks, the minimum length would propagate a shift to later chunks.
Chunks are then deduplicated by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfscan.llm.tables import low_disk_usage, unwrap_rows, wrap_rows
from shelfscan.llm.words import (
    Words,
    counts_to_offsets,
    slice_by_bytes,
    run_sums,
    salt_hashes,
    mix64,
    span_hashes,
)
from shelfscan.sources.scratch import materialize

# A random 16-bit value per byte, with one shared by all whitespace. The rolling hash thus covers the last 16 bytes.
_GEAR_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_GEAR_TABLE[9:14] = _GEAR_TABLE[32]

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_repeated_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in words, and whether to also deduplicate passages `within_documents`.

    Duplicates shorter than `min_words` are never removed. Those of at least `min_words` + 2 * `cut_window` + 7 words
    (51 by default) always are, although up to one window of words at each end, plus 16 bytes at the start, may remain.
    """

    min_words: int = 28
    cut_window: int = 8
    within_documents: bool = False


def gear_hashes(words: Words) -> np.ndarray:
    """Return the rolling hash `hash = 2 * hash + gear[byte]` at the end of each word, reset to 0 for each text.

    Whitespace is normalized to a single separator after each word before hashing.
    """
    edges = np.zeros(len(words.data) + 1, bool)
    edges[words.starts] = True
    edges[words.ends + 1] ^= True
    rolling = _GEAR_TABLE.take(words.data[np.logical_xor.accumulate(edges[:-1])])
    for shift in (1, 2, 4, 8):
        rolling[shift:] += rolling[:-shift] << shift
    starts = counts_to_offsets(words.ends - words.starts + 1)
    ends = starts[1:] - 1
    text_starts = starts[words.offsets[words.owners]]
    carryover = np.where(text_starts > 0, rolling[text_starts - 1], 0).astype(np.int64)
    return rolling[ends - 1] - (
        carryover << np.minimum(ends - text_starts, _GEAR_BITS)
    ).astype(np.uint16)


def split_into_chunks(
    words: Words, chunking: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's start word index, exclusive end word index, and the digest of its words."""
    min_keys = gear_hashes(words).astype(np.int64) << 32 | np.arange(len(words.owners))
    for _ in range(chunking.cut_window - 1):
        min_keys = np.minimum(min_keys[:-1], min_keys[1:])
    is_boundary = np.zeros(len(words.owners) + 1, bool)
    is_boundary[
        (min_keys[words.window_starts(chunking.cut_window)] & 0xFFFFFFFF) + 1
    ] = True
    is_boundary[words.offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    starts = starts[
        starts + chunking.min_words <= words.offsets[words.owners[starts] + 1]
    ]
    ends = boundaries[np.searchsorted(boundaries, starts + chunking.min_words)]
    return starts, ends, span_hashes(words.hashes(), starts, ends).view(np.int64)


def _chunk_rows(
    batches: Iterator[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = Words.of(batch["text"][row_slice])
            starts, _, digests = split_into_chunks(words, chunking)
            yield pa.record_batch(
                {
                    "digest": digests,
                    "holder": batch["holder"][row_slice].take(words.owners[starts]),
                }
            )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=n_words + 1)
            - np.bincount(ends, minlength=n_words + 1)
        )[:-1]
        > 0
    )


def _repeated_within_text_mask(
    starts: np.ndarray, ends: np.ndarray, digests: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag chunks that follow, without overlapping, the first chunk with the same digest in the same text."""
    _, first_indices, group_ids = np.unique(
        salt_hashes(digests.view(np.uint64), text_indices),
        return_index=True,
        return_inverse=True,
    )
    return starts >= ends[first_indices][group_ids]


def _remove_repeated_chunks(
    texts: pa.Array, ranks: pa.Array, shared_chunks: pa.Array, chunking: ChunkingConfig
) -> pa.Array:
    """Remove chunks that `shared_chunks` assigns to another document, including each span's trailing whitespace."""
    words = Words.of(texts)
    starts, ends, digests = split_into_chunks(words, chunking)
    shared_digests, owners = (
        field.to_numpy() for field in shared_chunks.flatten().flatten()
    )
    shared_digests, first_indices = np.unique(shared_digests, return_index=True)
    match_indices = pd.Index(shared_digests).get_indexer(digests)
    is_shared = match_indices >= 0
    is_duplicate = is_shared & (
        np.append(owners[first_indices], 0)[match_indices]
        != ranks.to_numpy()[words.owners[starts]]
    )
    if chunking.within_documents:
        is_duplicate |= _repeated_within_text_mask(
            starts, ends, digests, words.owners[starts]
        )
    is_repeated, is_removed = (
        _coverage_mask(starts[mask], ends[mask], len(words.owners))
        for mask in (is_shared, is_duplicate)
    )

    span_continues = np.append(
        is_removed[1:] & is_removed[:-1] & (np.diff(words.owners) == 0), False
    )
    first_words = np.flatnonzero(is_removed & ~np.roll(span_continues, 1))
    last_words = np.flatnonzero(is_removed & ~span_continues)
    text_indices = words.owners[first_words]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_words + 1],
        words.byte_offsets[text_indices + 1] - 1,
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.byte_offsets[1:] - 1] = False
    for start, end in zip(words.starts[first_words], byte_ends):
        keep_mask[start:end] = False
    text_buffers = np.split(
        words.data[keep_mask], np.cumsum(run_sums(keep_mask, words.byte_offsets))[:-1]
    )

    cleaned = pa.array(
        [buffer.tobytes() for buffer in text_buffers], pa.binary(), mask=texts.is_null()
    ).view(pa.string())
    spans = pa.StructArray.from_arrays(
        np.stack([first_words, last_words + 1]) - words.offsets[text_indices],
        fields=list(_SPAN_TYPE),
    )
    span_lists = pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.offsets), spans
    )
    counts = [run_sums(mask, words.offsets) for mask in (is_repeated, is_removed)]
    return pa.StructArray.from_arrays(
        [cleaned, *counts, span_lists], fields=list(_RESULT_TYPE)
    )


def _document_rank() -> Column:
    """Return `doc_id` or, if it is null, a hash of the text mapped to the top quarter of the bigint range."""
    return coalesce(
        col("doc_id").cast("bigint"), shiftrightunsigned(xxhash64("text"), 2) + 2**62
    )


def _document_key() -> Column:
    return xxhash64("doc_id", "text")


def _find_shared_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return, per document `key`, the `digest` and `owner` (minimum rank) of each chunk shared with other documents.

    Documents with no shared chunks are omitted.
    """

    def chunk_documents(doc_identifier: Column) -> DataFrame:
        texts = docs.select(doc_identifier.alias("holder"), "text")
        return texts.mapInArrow(
            partial(_chunk_rows, chunking=chunking), "digest bigint, holder bigint"
        )

    rank_bounds = (
        chunk_documents(_document_rank())
        .groupBy("digest")
        .agg(F.min("holder").alias("owner"), F.max("holder").alias("last"))
    )
    shared_chunks = materialize(
        rank_bounds.where("owner != last").drop("last"), "chunks"
    )
    matches = chunk_documents(_document_key()).join(shared_chunks, "digest")
    return matches.groupBy(col("holder").alias("key")).agg(
        collect_set(struct("digest", "owner")).alias("repeats")
    )


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from each `text` the chunks that also occur in a document with a lower id. All rows are preserved.

    Adds `n_repeated_words` (words in chunks shared with any other document), `n_removed_words`, and `removed_spans`
    (0-based word positions in the original text), replacing any existing columns with those names. Words must match
    exactly, but the type and amount of whitespace between them may differ.

    Null and empty texts are unchanged, and null ids rank last. Rows with the same id count as one document and are not
    deduplicated against each other. Empty input produces an empty result. Even a very long text is chunked by a single
    task, which needs about 30 times the text's size in memory.
    """
    with low_disk_usage(docs.sparkSession):
        repeats = materialize(_find_shared_chunks(docs, chunking), "repeats")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def deduplicate_texts(
        texts: pa.Array, ranks: pa.Array, shared_chunks: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeated_chunks(
                    texts[row_slice],
                    ranks[row_slice],
                    shared_chunks[row_slice],
                    chunking,
                )
                for row_slice in slice_by_bytes(texts)
            ]
        )

    joined = wrap_rows(docs, key=_document_key(), rank=_document_rank()).join(
        repeats, "key", "left"
    )
    deduplicated = joined.select(
        "row", deduplicate_texts("row.text", "rank", "repeats").alias("result")
    )
    return unwrap_rows(deduplicated.select("row", "result.*"), _RESULT_TYPE.names)
