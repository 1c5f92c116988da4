"""Tests for content-defined chunking and passage deduplication."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from shelfscan.llm import substrings
from shelfscan.llm.substrings import (
    ChunkingConfig,
    split_into_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from shelfscan.llm.words import Words
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)


def test_vectorised_gear_hash_matches_rolling_hash():
    texts = ["a b", random_text(1, 30), "", " x\nyz  é " + random_text(2, 5)]
    expected = []
    for text in texts:
        rolling_hash = 0
        data = b" ".join(text.encode().split())
        for byte, next_byte in zip(data, data[1:] + b" "):
            rolling_hash = (
                2 * rolling_hash + int(substrings._GEAR_TABLE[byte])
            ) % 2**16
            if next_byte == ord(" "):
                expected.append(rolling_hash)
    assert gear_hashes(Words.of(pa.array(texts))).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix = random_text(1, 1000)
    suffix = random_text(2, 1000)
    original_hashes, edited_hashes = (
        set(split_into_chunks(Words.of(pa.array([text])), ChunkingConfig())[2])
        for text in (f"{prefix} {suffix}", f"{prefix} x {suffix}")
    )
    assert len(original_hashes) > 400 and 0 < len(original_hashes - edited_hashes) < 15


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_only_duplicate_passages_from_later_documents(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("as_if_large")
    texts = [
        f"{random_text(1000 + n, 1 + n % 37)} {random_text(n % 100, 51)}\n{random_text(2000 + n, 1 + n % 23)} {random_text(3000, 27)}"
        for n in range(300)
    ]
    rows = (
        remove_repeated_passages(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.text == text and row.n_repeated_words >= 28
        for row, text in zip(rows[:100], texts)
    )
    for row, text in zip(rows[100:], texts[100:]):
        ((start, end),), words, passage_start = (
            row.removed_spans,
            text.split(),
            1 + row.doc_id % 37,
        )
        assert (
            passage_start <= start
            and end <= passage_start + 51
            and end - start == row.n_removed_words >= 28
        )
        assert row.text.split() == words[:start] + words[end:]


def shared_windows(texts: list[str], width: int) -> set[tuple]:
    doc_ids_by_window = defaultdict(set)
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - width + 1):
            doc_ids_by_window[tuple(words[start : start + width])].add(doc_id)
    return {window for window, doc_ids in doc_ids_by_window.items() if len(doc_ids) > 1}


def test_removes_long_duplicates_regardless_of_whitespace(spark):
    rng = Random(0)
    separators = [" ", "  ", "\r\n", "\t", " \n\x0b\x0c ", " " * 40]
    texts = []
    passages = [random_text(seed, 51 + seed % 2 * seed).split() for seed in range(60)]
    passages += [rng.choices("abcdefghijklmnop", k=51) for _ in range(60)]
    for doc_id in range(480):
        padding = [
            random_text(1000 * side + doc_id, rng.randint(0, 30)).split()
            for side in (1, 2)
        ]
        doc_separators = rng.choice(
            [[separator] for separator in separators] + [separators]
        )
        texts.append(
            "".join(
                rng.choice(doc_separators) + word
                for word in padding[0] + passages[doc_id % 120] + padding[1]
            )
        )

    rows = (
        remove_repeated_passages(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    assert len(shared_windows(texts, 51)) >= 120 and not shared_windows(
        [row.text for row in rows], 51
    )
    assert [row.text for row in rows[:120]] == texts[:120]
    duplicate_windows = shared_windows(texts, 28)
    for row, words in zip(rows, map(str.split, texts)):
        offsets = (
            offset
            for start, end in row.removed_spans
            for offset in range(start, end - 27)
        )
        assert all(
            tuple(words[offset : offset + 28]) in duplicate_windows
            for offset in offsets
        )


def test_deduplicates_within_documents_when_enabled(spark):
    passage = random_text(1, 80)
    text = " ".join(f"{passage} {random_text(seed, 5)}" for seed in range(2, 12))
    docs_df = make_documents(spark, [(1, text), (2, random_text(20, 300))])
    repetitive_doc, unique_doc = (
        remove_repeated_passages(docs_df, ChunkingConfig(within_documents=True))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        repetitive_doc.text.startswith(passage)
        and len(repetitive_doc.removed_spans) == 9
    )
    assert all(random_text(seed, 5) in repetitive_doc.text for seed in range(2, 12))
    assert repetitive_doc.n_removed_words > 9 * 55 and unique_doc.n_removed_words == 0


def test_handles_edge_case_rows(spark):
    text = random_text(1, 60)
    long_text = random_text(2, 150_000)
    repetitive_text = random_text(3, 80) + " " + random_text(3, 80)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, text),
        (5, text),
        (5, text),
        (9, repetitive_text),
    ]
    rows += [(6, " " + text.replace(" ", "\n")), (7, long_text), (8, long_text)]
    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(make_documents(spark, rows))
    )
    unchanged = [row for row in rows if row[0] not in (None, 6, 8)]
    actual = Counter((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert actual == Counter([*unchanged, (None, ""), (6, " "), (8, "")])
    assert_input_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_is_unchanged(spark, rows):
    assert (
        remove_repeated_passages(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
        == rows
    )
