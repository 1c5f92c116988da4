"""Tests for the corpus pipeline stages, run individually and end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents,
    replace_random_words,
    random_text,
    table,
    with_clashing_columns,
)

QUESTION = random_text(500, 20)


def write_tables(spark, folder, docs) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    table(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (i or None, random_text(i, 100), ["a", "b", None][i % 3]) for i in range(60)
    ]
    low_quality = [(100, None, "a"), (101, "too short", "b"), (102, "spam " * 80, None)]
    duplicates = [
        clean[1],
        (200, clean[2][1], "a"),
        (201, replace_random_words(clean[3][1], 1, 1), "b"),
    ]
    contaminated = [(300, f"{random_text(300, 60)} {QUESTION}", "a")]
    docs = with_clashing_columns(
        make_documents(spark, clean + low_quality + duplicates + contaminated)
    )
    location = write_tables(spark, tmp_path, docs)
    columns = docs.columns
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, location).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(Counter(row[:3] for row in docs.collect()))

    filtered, deduplicated, decontaminated, mixed, sharded = results
    assert filtered == Counter(clean + duplicates + contaminated)
    assert deduplicated == Counter(clean + contaminated)
    assert decontaminated == Counter(clean)
    assert Counter(source for _, _, source in mixed.elements()) == {
        "a": 40,
        "b": 33,
        None: 17,
    }
    assert (
        sharded
        == mixed
        == Counter(row[:3] for row in corpus_pipeline.run(spark, location).collect())
    )
    assert docs.select("shard", "position").distinct().count() == 90


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("sharding", [None, 1, 2, 3, 3, 4]),
        ("mixing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rows = [
        (1, None),
        (2, ""),
        (None, random_text(1, 60)),
        *[(3, random_text(2, 60))] * 2,
        (4, f"{random_text(3, 60_000)} {QUESTION}"),
    ]
    location = write_tables(
        spark, tmp_path, with_clashing_columns(make_documents(spark, rows))
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{location}/documents.parquet"), location
    )
    actual = Counter(row[:2] for row in result.collect())
    expected = Counter((doc_id, dict(rows)[doc_id]) for doc_id in kept)
    assert expected <= actual <= (expected + expected if name == "mixing" else expected)
    assert_input_columns_preserved(
        result, replaced=["shard"] if name == "sharding" else []
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_documents(spark, []))
        ).count()
        == 0
    )
