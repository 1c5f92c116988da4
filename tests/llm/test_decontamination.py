"""Tests comparing winnowing-based decontamination with a brute-force search."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

from shelfscan.llm import queries, statements
from shelfscan.llm.decontamination import drop_contaminated, with_benchmark_overlap
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents,
    random_text,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(statements.BENCHMARK_OVERLAP).fetchall()
    assert sorted(
        map(tuple, queries.benchmark_overlap(spark, sample).collect())
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_all_matches_for_all_item_lengths(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("as_if_large")
    rng = Random(1)
    items = [["c"], ["d", "a"], ["a", "d", "b"]] + [
        rng.choices("ab", k=length) for length in range(4, 22)
    ]
    texts = [
        rng.choices("abcd", [30, 30, 1, 2], k=rng.randrange(60)) for _ in range(150)
    ]
    expected = []
    for words in texts:
        hit_positions, matched_ids = set(), set()
        for item_id, item in enumerate(items):
            ngram_size = min(len(item), 10)
            ngrams = [
                item[start : start + ngram_size]
                for start in range(len(item) - ngram_size + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + ngram_size] in ngrams
            ):
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
        expected.append(
            (len(words), len(hit_positions), sorted(hit_positions), sorted(matched_ids))
        )

    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    rows = with_benchmark_overlap(docs, benchmark).orderBy("doc_id").collect()
    assert expected == [
        (
            row.n_words,
            row.n_hit,
            [position for span in row.hit_spans for position in range(*span)],
            row["items"],
        )
        for row in rows
    ]


def test_edge_case_rows(spark):
    passage = random_text(1, 12)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (1, None),
        (2, " ... "),
        (None, "lost id"),
        (3, "Café Olé"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "CAFé—x, CAFé...olé"),
        (4, "CAFÉ OLÉ"),
        (5, "😀\x00lost_\x7fid"),
        (5, "same id"),
    ]
    rows += [
        (None, f"{random_text(2, 100_000)} {passage}"),
        (None, "clean"),
        (6, passage),
        (6, passage),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    benchmark = table(spark, ITEMS_SCHEMA, items)
    overlap_df = with_benchmark_overlap(docs, benchmark)
    assert sorted(
        overlap_df.filter("contaminated")
        .select("n_words", "doc_id", "n_hit", "items")
        .collect()
    ) == [
        (3, 3, 2, ["3"]),
        (3, 5, 2, []),
        (12, 6, 12, ["10", "9"]),
        (12, 6, 12, ["10", "9"]),
        (100_012, None, 12, ["10", "9"]),
    ]
    assert_input_columns_preserved(overlap_df, replaced=["n_words"])
    clean_df = drop_contaminated(docs, benchmark)
    assert {row.text for row in clean_df.collect()} == {
        None,
        "",
        "CAFÉ OLÉ",
        "same id",
        "clean",
    }
    assert clean_df.columns == docs.columns


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "text")]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        with_benchmark_overlap(
            make_documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "text")])
        ).count()
        == 0
    )
