"""Tests comparing dual-tree search with brute-force scoring."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random
from unittest.mock import Mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfscan.llm import queries, search
from shelfscan.llm.dual_tree import (
    DualTreeSearch,
    MaxTree,
    SparseRows,
    assign_frequent_term_bits,
)
from shelfscan.llm.search import Bm25, rank_documents
from shelfscan.llm.statements import BENCHMARK_SEARCH
from shelfscan.llm.words import Words, counts_to_offsets
from tests.comparing import assert_same_table, collect_sorted_tuples
from tests.llm.corpora import make_documents, random_text, table, with_clashing_columns


def items(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def brute_force_top_k(
    docs: list[tuple], query_rows: list[tuple], k: int = 10
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_term_counts = [
        (doc_id, doc_tf) for doc_id, text in docs if (doc_tf := count_terms(text))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(doc_tf.total() for _, doc_tf in doc_term_counts)
    doc_freqs = Counter(term for _, doc_tf in doc_term_counts for term in doc_tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(query_tf: Counter, doc_tf: Counter) -> int:
        length_norm = 25 + 75 * doc_tf.total() * n_docs // total_terms
        saturated_tf = {
            term: 10**9 * doc_tf[term] // (1000 * doc_tf[term] + 8 * length_norm)
            for term in query_tf
            if term in doc_tf
        }
        return sum(
            query_tf[term] * idf[term] * saturated_tf[term] for term in saturated_tf
        )

    rows = []
    for item_id, text in query_rows:
        query_tf = count_terms(text)
        hits = sorted(
            (-score(query_tf, doc_tf), doc_id is None, doc_id or 0)
            for doc_id, doc_tf in doc_term_counts
        )[:k]
        rows += [
            (item_id, rank, None if is_null else doc_id, -neg_score)
            for rank, (neg_score, is_null, doc_id) in enumerate(hits, 1)
            if neg_score
        ]
    return sorted(rows, key=repr)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], counts_to_offsets(np.count_nonzero(matrix, axis=1))
    )


def make_topic_vectors(
    rng: np.random.Generator, n_rows: int, density: float
) -> np.ndarray:
    """Generate vectors that each draw from one of eight 20-term topics and always include its first term."""
    values = rng.integers(1, 4, (n_rows, 160)) * (rng.random((n_rows, 160)) < density)
    values[:, ::20] = 1
    return values * (np.arange(160) // 20 == rng.integers(0, 8, (n_rows, 1)))


@pytest.mark.parametrize(
    ("n_queries", "n_docs", "k"), [(1, 1, 3), (9, 65, 1), (600, 7, 10), (100, 6000, 5)]
)
def test_dual_tree_search_returns_top_k_inner_products(n_queries, n_docs, k):
    rng = np.random.default_rng(n_docs)
    query_vectors = make_topic_vectors(rng, n_queries, 0.2)
    doc_vectors = make_topic_vectors(rng, n_docs, 0.2)
    doc_ids = rng.permutation(n_docs) - 3
    term_bits = assign_frequent_term_bits(np.count_nonzero(doc_vectors, axis=0))
    searcher = DualTreeSearch(
        MaxTree.of(to_sparse_rows(query_vectors), term_bits),
        160,
        k,
        np.zeros(n_queries, np.int64),
    )
    for batch in np.array_split(np.arange(n_docs), min(n_docs, 2)):
        searcher.search(
            MaxTree.of(to_sparse_rows(doc_vectors[batch]), term_bits),
            doc_ids[batch],
            np.zeros(len(batch), bool),
        )

    top_k = (
        (query, sorted(zip(-scores, doc_ids))[:k])
        for query, scores in enumerate(query_vectors @ doc_vectors.T)
    )
    expected = [
        (query, doc_id, False, -neg_score)
        for query, hits in top_k
        for neg_score, doc_id in hits
        if neg_score
    ]
    assert sorted(zip(*searcher.hits())) == sorted(expected)
    assert n_docs < 1000 or searcher.scored_pairs < 0.15 * n_queries * n_docs


def test_unreachable_score_thresholds_prune_at_root():
    rng = np.random.default_rng(0)
    term_bits = np.zeros(160, np.uint64)
    searcher = DualTreeSearch(
        MaxTree.of(to_sparse_rows(make_topic_vectors(rng, 50, 0.2)), term_bits),
        160,
        3,
        np.full(50, 10**6),
    )
    searcher.search(
        MaxTree.of(to_sparse_rows(make_topic_vectors(rng, 500, 0.2)), term_bits),
        np.arange(500),
        np.zeros(500, bool),
    )
    assert (searcher.scored_pairs, len(searcher.hits()[0])) == (0, 0)


def test_length_normalization_is_exact_for_huge_corpus():
    counts = SparseRows(np.array([0]), np.array([7]), np.array([0, 1]))
    saturated_tf = Bm25().saturated(counts, np.array([10**8]), 10**11, 10**14).values
    assert saturated_tf.tolist() == [7 * 10**9 // (7000 + 8 * (25 + 75 * 10**5))]


@pytest.mark.parametrize("tiny_parts", [False, True])
def test_rankings_match_brute_force(spark, monkeypatch, tiny_parts):
    if tiny_parts:
        monkeypatch.setattr(search, "ITEM_BLOCK_BYTES", 2000)
        monkeypatch.setattr(search, "TREE_ENTRIES", 300)
    rng = Random(1)
    words = random_text(1, 300).split()

    def make_zipf_text(length: int) -> str:
        return " ".join(
            rng.choices(words, [1 / rank for rank in range(1, 301)], k=length)
        )

    texts = [make_zipf_text(rng.randint(1, 60)) for _ in range(700)]
    docs = list(zip(rng.sample(range(-500, 5000), 1000), texts + [texts[0]] * 300))
    query_rows = list(
        enumerate([texts[0], *(make_zipf_text(rng.randint(1, 12)) for _ in range(25))])
    )
    ranked_df = rank_documents(
        make_documents(spark, docs).repartition(3), items(spark, query_rows), k=4
    )
    assert collect_sorted_tuples(ranked_df) == brute_force_top_k(docs, query_rows, k=4)


@pytest.mark.parametrize(
    ("vocabulary_bytes", "n_passes"), [(search.VOCABULARY_BYTES, 1), (0, 3)]
)
def test_blocks_share_corpus_scan_when_vocabulary_fits(
    spark, monkeypatch, vocabulary_bytes, n_passes
):
    monkeypatch.setattr(search, "ITEM_BLOCK_BYTES", 3000)
    monkeypatch.setattr(search, "VOCABULARY_BYTES", vocabulary_bytes)
    monkeypatch.setattr(search, "_counted", count_spy := Mock(wraps=search._counted))
    docs = [
        (doc_id, f"w{doc_id % 40} w{doc_id % 7} " * (1 + doc_id % 3))
        for doc_id in range(200)
    ]
    query_rows = [(item_id, f"w{item_id} w{item_id + 9}") for item_id in range(30)]
    assert collect_sorted_tuples(
        rank_documents(make_documents(spark, docs), items(spark, query_rows))
    ) == brute_force_top_k(docs, query_rows)
    assert count_spy.call_count == n_passes


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, " ,_"),
        (None, "Tea, TEA"),
        (5, "tea tea"),
        (5, "tea tea"),
        (4, "tea-tea"),
    ]
    docs += [
        (6, "É x 4b_c"),
        (7, "é"),
        (8, f"{random_text(1, 200_000)} tea needle"),
        (8, "needle"),
    ]
    query_rows = [
        (1, None),
        (2, ""),
        (3, "tea"),
        (3, "tea"),
        (None, "needle needle"),
        (4, "absent"),
        (5, "É 4B é x"),
    ]
    query_rows += [(6, random_text(1, 5000))]
    ranked_df = rank_documents(
        with_clashing_columns(make_documents(spark, docs)),
        with_clashing_columns(items(spark, query_rows)),
    )
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(ranked_df) == brute_force_top_k(docs, query_rows)
    assert sorted(
        set(collect_sorted_tuples(ranked_df.filter("item_id = 3"), "rank", "doc_id"))
    ) == list(enumerate([4, 5, 5, None, 8], 1))


def test_hash_collisions_do_not_merge_terms(spark):
    # The second word is constructed to have the same hash as the first.
    colliding_terms = ["characterization", "xc0jiwznqb97nqi0"]
    assert len(set(Words.of(pa.array(colliding_terms)).hashes())) == 1
    rows = list(enumerate(colliding_terms))
    ranked_df = rank_documents(make_documents(spark, rows), items(spark, rows))
    assert collect_sorted_tuples(ranked_df, "item_id", "doc_id") == [(0, 0), (1, 1)]


@pytest.mark.parametrize(
    ("docs", "asked"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "?")])]
)
def test_returns_no_rows_without_documents_or_query_terms(spark, docs, asked):
    assert (
        rank_documents(make_documents(spark, docs), items(spark, asked)).collect() == []
    )


def test_search_matches_reference_sql_on_sample_corpus(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        assert_same_table(
            queries.benchmark_search(spark, sample),
            pa.table(connection.sql(BENCHMARK_SEARCH)),
        )
