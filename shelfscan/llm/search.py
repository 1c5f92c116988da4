"""Exact top-k BM25 ranking of all documents for a large set of query items.

A single pass reduces each document to its length and its counts of the query terms, which are aggregated into corpus
statistics. Items are then processed in blocks of bounded size. Each task builds trees over its own documents and runs
a dual-tree search against the block's tree (`dual_tree`). Only each task's top hits are shuffled, never texts or
postings, so neither frequent terms nor large groups of duplicates cause skew.

Scores are integers, so that scores, bounds and ties do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from shelfscan.llm.dual_tree import (
    DualTreeSearch,
    MaxTree,
    SparseRows,
    assign_frequent_term_bits,
)
from shelfscan.llm.tables import broadcast_by_value, low_disk_usage, text_or_empty
from shelfscan.llm.words import (
    Words,
    counts_to_offsets,
    pack,
    slice_by_bytes,
    run_sums,
    unpack,
)
from shelfscan.operators.ranking import top_per_group
from shelfscan.sources.scratch import (
    materialize,
    materialize_sequentially,
    materialize_result,
)

# Approximate size of an item block, including space for its hits. Each block is collected and broadcast.
ITEM_BLOCK_BYTES = 8 * 2**20
_HIT_BYTES = 24

# Blocks share a corpus scan as long as their combined vocabulary, which is broadcast, fits within this size.
VOCABULARY_BYTES = 8 * 2**20

# Approximate number of leaf entries per document tree. Bounds task memory.
TREE_ENTRIES = 2**20

# A 1-in-N sample of documents is searched first. Its k-th best scores seed the pruning thresholds for the rest.
_LEAD_SHARE = 32

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_TERM_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_VECTOR_SCHEMA = "doc_id bigint, n_terms bigint, terms binary, counts binary"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 in tenths and b in percent. Scores are fixed-point integers scaled by 10**9."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be a share, got {self}"
            )

    def term_weights(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the inverse document frequencies, scaled by 1000."""
        ratios = (
            (2 * n_documents + 2) / (2 * frequency + 1)
            for frequency in doc_frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def saturated(
        self,
        counts: SparseRows,
        doc_lengths: np.ndarray,
        n_documents: int,
        n_terms: int,
    ) -> SparseRows:
        """Return the saturated, length-normalized term frequencies, scaled by 10**6."""
        # Use Python integers: in a large corpus the product overflows 64 bits before the division.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        ).astype(np.int64)
        length_norms = np.repeat(
            self.k1_tenths * (100 - self.b_percent + relative_lengths),
            np.diff(counts.offsets),
        )
        return SparseRows(
            counts.terms,
            10**9 * counts.values // (1000 * counts.values + length_norms),
            counts.offsets,
        )


@dataclass(frozen=True)
class _VectorizedCorpus:
    """Materialized term-count `vectors` of the documents over a vocabulary, with corpus statistics."""

    vocabulary: pd.Index
    vectors: DataFrame
    frequencies: np.ndarray
    n_documents: int
    n_terms: int


@dataclass(frozen=True)
class _ItemBlock:
    """The broadcast state a task needs to score its documents against a block of items."""

    items: MaxTree
    item_numbers: np.ndarray
    is_asked: np.ndarray
    term_bits: np.ndarray
    n_documents: int
    n_terms: int


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words.of(texts, fold_case=True, letters=_TERM_BYTES)


def _count_terms(words: Words, vocabulary: pd.Index) -> SparseRows:
    """Count each vocabulary term in each text. Each distinct word is looked up once, by its bytes."""
    encoded = words.spellings().dictionary_encode()
    terms = vocabulary.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]
    keys, counts = np.unique(
        (words.owners << 32 | terms)[terms >= 0], return_counts=True
    )
    return SparseRows(
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(words.offsets)) << 32),
    )


def _vectorize_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = _tokenize(batch["text"][row_slice])
            vectors = _count_terms(words, vocabulary.value)
            terms, counts = (
                pack(array.astype(np.uint32), vectors.offsets)
                for array in (vectors.terms, vectors.values)
            )
            ids = batch["doc_id"][row_slice]
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_terms": words.counts,
                    "terms": terms,
                    "counts": counts,
                }
            )


def _count_partition_frequencies(
    batches: Iterator[pa.RecordBatch], n_terms: int
) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(n_terms, np.int64)
    for batch in batches:
        doc_counts += np.bincount(
            unpack(batch["terms"], np.uint32)[0], minlength=n_terms
        )
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
    )


def _document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    partial_sums = vectors.select("terms").mapInArrow(
        partial(_count_partition_frequencies, n_terms=n_terms),
        "term long, holders long",
    )
    sums = partial_sums.groupBy("term").sum("holders").toArrow()
    frequencies = np.zeros(n_terms, np.int64)
    frequencies[sums[0].to_numpy()] = sums[1].to_numpy()
    return frequencies


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    floors: np.ndarray,
    k: int,
    bm25: Bm25,
) -> Iterator[pa.RecordBatch]:
    block: _ItemBlock = shared.value
    search = DualTreeSearch(block.items, len(block.term_bits), k, floors)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["terms"], 4 * TREE_ENTRIES)
    ):
        (terms, offsets), (counts, _) = (
            unpack(rows[name], np.uint32) for name in ("terms", "counts")
        )
        offsets = counts_to_offsets(
            run_sums(is_query_term := block.is_asked[terms], offsets)
        )
        counts = SparseRows(
            terms[is_query_term].astype(np.int64),
            counts[is_query_term].astype(np.int64),
            offsets,
        )
        vectors = bm25.saturated(
            counts, rows["n_terms"].to_numpy(), block.n_documents, block.n_terms
        )
        ids = rows["doc_id"].fill_null(0).to_numpy()
        is_null = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
        search.search(MaxTree.of(vectors, block.term_bits), ids, is_null)
    items, ids, is_null, scores = search.hits()
    yield pa.record_batch(
        {
            "item": block.item_numbers[items],
            "doc_id": pa.array(ids, mask=is_null),
            "score": scores,
        }
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["item"], [desc("score"), asc_nulls_last("doc_id")], k)


def _counted(docs: DataFrame, terms: pa.Array) -> _VectorizedCorpus:
    vocabulary = pd.Index(terms.to_pylist(), dtype=object)
    vectors = docs.mapInArrow(
        partial(
            _vectorize_partition,
            vocabulary=broadcast_by_value(docs.sparkSession, vocabulary),
        ),
        _VECTOR_SCHEMA,
    )
    vectors = materialize(vectors.where("n_terms > 0"), "term_counts")
    totals = vectors.select(count("*"), F.sum("n_terms")).first()
    return _VectorizedCorpus(
        vocabulary, vectors, _document_frequencies(vectors, len(vocabulary)), *totals
    )


def _search_block(
    corpus: _VectorizedCorpus, items: pa.Table, k: int, bm25: Bm25
) -> DataFrame:
    """Return the top `k` hits (`doc_id`, `score`, `position`) for each `item` in a block."""
    vectors = corpus.vectors
    item_numbers = items["item"].to_numpy()
    query_counts = _count_terms(_tokenize(items["text"]), corpus.vocabulary)
    is_query_term = (
        np.bincount(query_counts.terms, minlength=len(corpus.vocabulary)) > 0
    )
    term_bits = assign_frequent_term_bits(corpus.frequencies * is_query_term)
    weights = (
        query_counts.values
        * bm25.term_weights(corpus.frequencies, corpus.n_documents)[query_counts.terms]
    )
    item_tree = MaxTree.of(
        SparseRows(query_counts.terms, weights, query_counts.offsets), term_bits
    )
    block = _ItemBlock(
        item_tree,
        item_numbers,
        is_query_term,
        term_bits,
        corpus.n_documents,
        corpus.n_terms,
    )
    block_broadcast = broadcast_by_value(vectors.sparkSession, block)

    def search_vectors(subset: DataFrame, floors: np.ndarray) -> DataFrame:
        search = partial(
            _search_partition, shared=block_broadcast, floors=floors, k=k, bm25=bm25
        )
        return subset.mapInArrow(search, "item bigint, doc_id bigint, score bigint")

    in_sample = pmod(xxhash64("doc_id"), lit(_LEAD_SHARE)) == 0
    sample_hits = materialize(
        _best(
            search_vectors(
                vectors.where(in_sample), np.zeros(len(item_numbers), np.int64)
            ),
            k,
        ),
        "hits",
    )
    kth_scores = dict(
        sample_hits.where(col("position") == k).select("item", "score").collect()
    )
    remaining_hits = search_vectors(
        vectors.where(~in_sample),
        np.array([kth_scores.get(item, 0) for item in item_numbers], np.int64),
    )
    return _best(remaining_hits.unionByName(sample_hits.drop("position")), k)


def _plan_passes(
    blocks: Iterable[DataFrame],
) -> Iterator[tuple[pa.Array, list[DataFrame]]]:
    """Yield the vocabulary and item blocks for each corpus scan. Only one block is collected at a time."""
    terms, pass_blocks = pa.array([], pa.binary()), []
    for block in blocks:
        texts = block.select("text").toArrow()["text"]
        if not len(texts) or not len(
            block_terms := _tokenize(texts).spellings().unique()
        ):
            continue
        merged_terms = pa.concat_arrays([terms, block_terms]).unique()
        if pass_blocks and merged_terms.nbytes > VOCABULARY_BYTES:
            yield terms, pass_blocks
            merged_terms, pass_blocks = block_terms, []
        terms = merged_terms
        pass_blocks = [*pass_blocks, block]
    if pass_blocks:
        yield terms, pass_blocks


def _search_pass(
    docs: DataFrame, terms: pa.Array, blocks: list[DataFrame], k: int, bm25: Bm25
) -> DataFrame:
    corpus = _counted(docs, terms)
    return materialize_sequentially(
        (_search_block(corpus, block.toArrow(), k, bm25) for block in blocks), "hits"
    )


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top `k` documents with a positive score for each item (`item_id`, `text`).

    The result has `item_id`, `rank` (1-based), `doc_id` and `score`. Terms are runs of ASCII letters, ASCII digits and
    non-ASCII characters; only A to Z are lowercased. A term repeated in an item counts once per occurrence. Ties are
    broken by ascending `doc_id`, nulls last.

    Null or empty texts have no terms: such documents are excluded from the statistics, and such items produce no rows.
    If either input is empty, so is the result. Duplicate document rows are counted and ranked separately, and each
    item row gets its own ranking regardless of its id. Texts are never split, so a task needs about 20 times a text's
    size in memory. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    with low_disk_usage(spark):
        items = materialize(
            items.select(
                "item_id", "text", monotonically_increasing_id().alias("item")
            ),
            "items",
        )
        n_bytes = (
            items.select(F.sum(octet_length(text_or_empty()) + _HIT_BYTES * k)).first()[
                0
            ]
            or 0
        )
        n_blocks = math.ceil(n_bytes / ITEM_BLOCK_BYTES)
        pass_hits = [
            spark.createDataFrame(
                [], "item bigint, doc_id bigint, score bigint, position bigint"
            ).limit(0)
        ]
        block_id = pmod(xxhash64("item"), lit(n_blocks))
        for terms, blocks in _plan_passes(
            items.where(block_id == i).drop("item_id") for i in range(n_blocks)
        ):
            pass_hits.append(
                materialize_result(
                    spark, partial(_search_pass, docs, terms, blocks, k, bm25), "hits"
                )
            )
    hits = reduce(DataFrame.unionByName, pass_hits).join(items.drop("text"), "item")
    return hits.select(
        "item_id", col("position").cast("int").alias("rank"), "doc_id", "score"
    )
