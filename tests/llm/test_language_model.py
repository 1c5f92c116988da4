"""Tests for the GRU language model and document scoring."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfscan.llm import language_model, queries
from shelfscan.llm.gru import END, Gru
from shelfscan.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tests.llm.corpora import make_documents, random_text, with_clashing_columns


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    return [
        (
            len(doc),
            sum(token in counts for token in doc),
            sum(math.log10((counts[token] + 1) / total) for token in doc),
        )
        for doc in map(tokenize, texts)
    ]


@pytest.fixture
def network():
    model = Gru(np.arange(20, 0, -1) ** 2, hidden=4)
    return model, np.random.default_rng(0).normal(0, 0.7, len(model.initial(0)))


def test_backpropagation_matches_finite_differences(network):
    (model, params), rng = network, np.random.default_rng(1)
    window = (*rng.integers(0, 20, (2, 9, 5)), rng.uniform(-1, 1, (4, 5)))
    assert END in window[0]
    numerical_gradient = [
        (
            model.gradient(params + step, *window)[0]
            - model.gradient(params - step, *window)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert model.gradient(params, *window)[1] == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_class_factored_softmax_sums_to_one(network):
    model, params = network
    log_probs = [
        model.score(params, np.array([3, 7, symbol, END]), 1, 8)[2]
        for symbol in range(20)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_scores_are_independent_of_window_size_batch_size_and_adjacent_documents(
    network,
):
    (model, params), rng = network, np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 20, length), END) for length in (0, 90, 3, 0, 17, 40)
    ]
    unbatched_scores = np.concatenate(
        [model.score(params, text, 1, 100) for text in texts]
    )
    assert model.score(params, np.concatenate(texts), 4, 7) == pytest.approx(
        unbatched_scores
    )


def test_sample_corpus_counts_are_exact_and_held_out_scores_beat_baseline(
    spark, sample
):
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.language_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    train_rows, held_out_rows = (
        [row for row in rows if row.held_out == is_held_out]
        for is_held_out in (False, True)
    )
    expected = unigram_scores(
        [texts[row.doc_id] for row in train_rows], [texts[row.doc_id] for row in rows]
    )
    assert np.allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows],
        expected,
        rtol=1e-10,
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.25
    )


def test_model_learns_long_range_dependencies(spark):
    rng = Random(1)

    def make_sentence(open_id: int, close_id: int) -> str:
        return f"open{open_id} {' '.join(rng.choices('abcd', k=3))} close{close_id}"

    train_texts = [
        " ".join(make_sentence(kind, kind) for kind in rng.choices(range(2), k=20))
        for _ in range(1500)
    ]
    model = train_language_model(make_documents(spark, enumerate(train_texts)))
    eval_docs = make_documents(
        spark, [(1, make_sentence(0, 0)), (2, make_sentence(0, 1))]
    )
    matched, mismatched = sorted(score_documents(eval_docs, model).collect())
    assert matched.score > mismatched.score + 1
    assert matched.base_score == pytest.approx(mismatched.base_score, abs=0.1)


def reference_gru_score(
    model: language_model.LanguageModel, train_texts: list[str], text: str
) -> float:
    """Compute the text's log10 probability token by token, using standard GRU and class-factored softmax equations."""

    def tokenize(texts: list[str]) -> list[int]:
        return language_model._tokenize(pa.array(texts))[0].tolist()

    def softmax(layer: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(layer @ np.append(state, 1))
        return exp_logits / exp_logits.sum()

    counts = Counter(tokenize(train_texts))
    vocab = model.vocabulary.tokens[: model.vocabulary.n_own].tolist()
    weights = model.network.weights(model.parameters.astype(float))
    classes = model.network.classes
    state, symbol, log_prob = np.zeros(model.settings.hidden), END, 0.0
    for token in tokenize([text]):
        input_proj = np.split(
            weights.from_input @ weights.embedding[symbol] + weights.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(weights.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        symbol = vocab.index(token) if token in vocab else len(vocab) + token % 256
        members = np.flatnonzero(classes == classes[symbol])
        prob = (
            softmax(weights.to_class)[classes[symbol]]
            * softmax(weights.to_symbol[members])[symbol - members[0]]
        )
        if token not in vocab:
            bucket_counts = (
                n + 1
                for other, n in counts.items()
                if other not in vocab and other % 256 == token % 256
            )
            prob *= (counts[token] + 1) / (sum(bucket_counts) + 1)
        log_prob += math.log10(prob)
    return log_prob


def test_scores_match_reference_implementation(spark):
    rng = Random(2)
    words = random_text(2, 400).split()
    corpus = [" ".join(rng.choices(words, range(400, 0, -1), k=60)) for _ in range(200)]
    model = train_language_model(
        make_documents(spark, enumerate(corpus)),
        ModelSettings(network_words=100, periods=2),
    )
    texts = ["", corpus[0], f"{corpus[1]} unseen {corpus[2]}"]
    scores = [
        row.score
        for row in sorted(
            score_documents(make_documents(spark, enumerate(texts)), model).collect()
        )
    ]
    assert scores == pytest.approx(
        [reference_gru_score(model, corpus, text) for text in texts], rel=1e-5
    )


def test_joined_and_broadcast_counts_give_same_scores_on_edge_cases(spark):
    train_texts = [
        None,
        "",
        "É é A a a the the the the the the the",
        random_text(1, 300),
        random_text(1, 200),
    ]
    texts = [*train_texts, "unseen", "unseen", random_text(1, 20_000)]
    docs = with_clashing_columns(
        make_documents(spark, ((None, text) for text in texts))
    )
    results = []
    for n_broadcast_words in (1, 10_000):
        settings = ModelSettings(
            network_words=1, shipped_words=n_broadcast_words, periods=1
        )
        model = train_language_model(
            make_documents(spark, enumerate(train_texts)), settings
        )
        results.append(
            np.array(sorted(row[1:] for row in score_documents(docs, model).collect()))
        )
    assert np.allclose(results[0][:, :3], sorted(unigram_scores(train_texts, texts)))
    assert np.allclose(*results, rtol=1e-4) and (results[0][:, 3] < 0).all()


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []))
    (row,) = score_documents(make_documents(spark, [(1, "two words")]), model).collect()
    assert row[1:4] == (3, 0, 0) and -20 < row.score < 0
    assert score_documents(make_documents(spark, []), model).count() == 0
