"""Tests for source mixing: per-source targets, epoch counts and weighted sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit, when

from shelfscan.llm import queries
from shelfscan.llm.mixing import (
    Budget,
    cyclic_weights,
    mix_sources,
    with_copy_counts,
    word_count,
)
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents,
    get_executed_plan,
    random_text,
    table,
    with_clashing_columns,
)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # The budget is 2900. "B" (weight 5) hits its cap immediately, "a" (2) only after redistribution, and
    # the remaining 2100 are allocated to "é" (1) and null (5).
    counts = {"B": 10, "a": 30, "é": 50, None: 110}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_documents(
        spark,
        (
            (doc_id, random_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ),
    )
    rows = with_copy_counts(
        docs, cyclic_weights(docs, (5, 2, 1)), word_count(), lit(1), Budget(1.45)
    ).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"B": 200, "a": 600, "é": 350, None: 1750}
    )
    assert Counter((row.source, row.copies) for row in rows) == {
        ("B", 2): 10,
        ("a", 2): 30,
        ("é", 0): 15,
        ("é", 1): 35,
        (None, 1): 45,
        (None, 2): 65,
    }


def test_sample_corpus_mix_is_within_half_a_document_of_each_target(spark, sample):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample).collect():
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert (
            sum(row.size for row in rows) == rows[0].source_size >= rows[0].target / 2
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
    first_rows = [rows[0] for rows in by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )


def reference_sampling_key(doc_id: int, text: str, quality: float) -> float:
    hash_value = 42
    for part in (bytes(4), doc_id.to_bytes(8, "little"), text.encode()):
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return -math.log(((hash_value >> 12) + 0.5) / 2**52) / quality


def test_sampling_matches_per_source_sort_and_prefix_sum(spark):
    rows = [
        (doc_id, random_text(doc_id, 1 + doc_id % 47), "abbccc"[doc_id % 6])
        for doc_id in range(3000)
    ]
    docs = make_documents(spark, rows)
    copy_counts_df = with_copy_counts(
        docs,
        cyclic_weights(docs, [1]),
        word_count(),
        1 + col("doc_id") % 5,
        Budget(0.8),
    )
    target = 0.8 * sum(len(text.split()) for _, text, _ in rows) / 3
    expected = {}
    for source in "abc":
        source_rows = (row for row in rows if row[2] == source)
        ranked = sorted(
            (
                reference_sampling_key(doc_id, text, 1 + doc_id % 5),
                doc_id,
                len(text.split()),
            )
            for doc_id, text, _ in source_rows
        )
        epochs, remaining_budget = divmod(target, sum(size for *_, size in ranked))
        for _, doc_id, size in ranked:
            expected[doc_id], remaining_budget = (
                epochs + (size / 2 <= remaining_budget),
                remaining_budget - size,
            )
    assert dict(copy_counts_df.select("doc_id", "copies").collect()) == expected


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = make_documents(spark, ((doc_id, "word", "hot") for doc_id in range(20_000)))
    weights = cyclic_weights(docs, [1])
    quality = col("doc_id") % 2 * 2 + 1

    def sample_doc_ids(df, seed):
        mixed_df = mix_sources(df, weights, lit(1), quality, Budget(0.05, seed=seed))
        return sorted(row.doc_id for row in mixed_df.collect())

    sampled_ids = sample_doc_ids(docs, 0)
    assert (
        len(sampled_ids) == 1000
        and 700 < sum(doc_id % 2 for doc_id in sampled_ids) < 790
    )
    assert (
        sampled_ids == sample_doc_ids(docs.repartition(7), 0) != sample_doc_ids(docs, 1)
    )


@pytest.mark.parametrize("large", [False, True])
def test_sampling_cutoff_can_fall_between_duplicate_rows(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs = make_documents(
        spark,
        [(None, "four words each time", None)] * 1000 + [(1, "two words", "other")] * 7,
    )
    weights = table(
        spark, "source string, weight double", [(None, 4000), ("other", 14)]
    )
    rows = with_copy_counts(
        docs.repartition(5), weights, word_count(), lit(1), Budget(1.3)
    ).collect()
    assert Counter((row.doc_id, row.copies) for row in rows) == {
        (None, 2): 300,
        (None, 1): 700,
        (1, 2): 2,
        (1, 1): 5,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "silent"),
        (None, "a b", None),
        (None, "a b", None),
        (2, random_text(1, 100_000), "long"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (3, "not wanted", "unlisted")])
    )
    weights = table(
        spark, "source string, weight double", [("silent", 1), (None, 1), ("long", 1)]
    )
    args = (
        docs,
        weights,
        word_count(),
        when(col("doc_id") == 2, float("nan")),
        Budget(corpus_share=9),
    )
    copy_counts_df = with_copy_counts(*args)
    assert Counter(
        (row.doc_id, row.size, row.target, row.copies)
        for row in copy_counts_df.collect()
    ) == Counter(
        [
            (1, 0, 0, 0),
            (None, 2, 8, 2),
            (None, 2, 8, 2),
            (2, 100_000, 200_000, 2),
            (3, 2, 0, 0),
        ]
    )
    mixed_df = mix_sources(*args)
    assert mixed_df.count() == 6 and mixed_df.columns == docs.columns
    assert "hashpartitioning" not in get_executed_plan(
        mixed_df
    ) and "Python" not in get_executed_plan(mixed_df)
    assert_input_columns_preserved(mixed_df)


def test_empty_input_produces_empty_mix(spark):
    docs = make_documents(spark, [])
    assert (
        mix_sources(docs, cyclic_weights(docs, [1]), word_count(), lit(1)).count() == 0
    )
