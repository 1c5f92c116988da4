"""Test token ids against the reference tokenizer, first-fit decreasing against a linear search, and packing round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscan.llm import packing, queries, tokens
from shelfscan.llm.packing import (
    PackingConfig,
    TournamentTree,
    first_fit_decreasing,
    pack_sequences,
    explode_pieces,
)
from shelfscan.llm.tokens import TextEncoder
from tests.comparing import collect_sorted_tuples
from tests.instances import read_rows
from tests.llm.corpora import make_documents, random_text, with_clashing_columns


@pytest.fixture(scope="module")
def byte_level() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


def reference_token_ids(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_chunks(
    tokenizer_path: str, rows: list[tuple], sequence_length: int, end_id: int = 0
) -> Counter:
    ids_with_eos = (
        ids + [end_id]
        for ids in reference_token_ids(tokenizer_path, [text for _, text in rows])
    )
    return Counter(
        (
            doc_id,
            start,
            len(ids),
            np.array(ids[start : start + sequence_length], "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(rows, ids_with_eos)
        for start in range(0, len(ids), sequence_length)
    )


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(byte_level, monkeypatch, file):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 30_000)
    fragments = [*" \n\t\r\x0b\x1c\x00\x7f\x85\xa0   　᠎﻿", *"   '.,-«7é棚😀́`@[{"]
    fragments += [
        "s",
        "re",
        "ll",
        "The",
        "x",
        "'t",
        "<|endoftext|>",
        "<|",
        "42",
        ".\n",
        " ñandú",
        " word",
    ]
    rng = Random(0)
    tokenizer_path = str(Path(byte_level).with_name(file))
    encoder = TextEncoder(tokenizer_path)
    for _ in range(12):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(1, 14)))
                for _ in range(500)
            ),
            None,
        ]
        ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(tokenizer_path, texts)
    assert [part.tolist() for part in encoder.encode(pa.array([None, ""]))] == [
        [],
        [0, 0, 0],
    ]


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20))))
        == expected
    )


def test_tournament_tree_rejects_oversized_item():
    with pytest.raises(ValueError, match="no bin"):
        TournamentTree(1, 5).place(6)


def test_sample_corpus_packs_losslessly_with_little_padding(spark, sample, byte_level):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    pieces = queries.packed_pieces(spark, sample).orderBy("offset").collect()
    expected_chunks = reference_chunks(byte_level, rows, 1024)
    expected_pieces = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, doc_tokens, ids in expected_chunks
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected_pieces)
    token_counts = defaultdict(int)
    for piece in pieces:
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= 1024 and sum(
        token_counts.values()
    ) > 0.99 * 1024 * len(token_counts)


def test_groups_depend_on_seed_but_not_on_partitioning(spark, byte_level):
    docs = make_documents(
        spark, [(seed, random_text(seed, seed % 40)) for seed in range(300)]
    )
    runs = [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            pack_sequences(df, byte_level, PackingConfig(50, 0, 9000, seed))
        )
        for df, seed in runs
    )
    assert baseline == repartitioned != reseeded
    assert len({row[0] >> 32 for row in baseline}) > 5


@pytest.mark.parametrize("end_id", [0, 2**32 - 1])
def test_handles_edge_case_rows(spark, byte_level, monkeypatch, set_conf, end_id):
    if end_id:
        monkeypatch.setattr(packing, "_GROUP_SLACK", 0.2)
        set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "same id"),
        (3, "same id!"),
        (4, random_text(4, 60_000)),
    ]
    rows += [(5, " a" * 99), (6, " a" * 100), *[(7, "a repeated row")] * 2000]
    docs = with_clashing_columns(make_documents(spark, rows))
    sequences_df = pack_sequences(
        docs, byte_level, PackingConfig(100, end_id, group_bytes=60_000)
    )
    pieces = explode_pieces(sequences_df).collect()
    piece_counts = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    )
    assert piece_counts == reference_chunks(byte_level, rows, 100, end_id)
    assert (
        max(
            Counter(
                piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 7
            ).values()
        )
        < 300
    )
    sequences = sequences_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [end_id] * padding
        )
        assert sum(piece.length for piece in sequence.pieces) == sequence.n_tokens


def test_power_of_two_length_is_not_padded_and_empty_input_produces_no_sequences(
    spark, byte_level
):
    assert (
        len(
            pack_sequences(make_documents(spark, [(1, "a b c")]), byte_level)
            .first()
            .ids
        )
        == 4 * 4
    )
    assert pack_sequences(make_documents(spark, []), byte_level).collect() == []
