"""Document scoring with a recurrent language model trained on the corpus itself.

Texts are tokenized into words, with ASCII letters lowercased, plus one end-of-text token. Spark counts all tokens, and
the most frequent get their own symbol in the network. Any other word is predicted by its suffix class and then by its
add-one smoothed count within that class, so every text gets a properly normalized probability.

Training runs for one epoch, split into a few rounds of parameter averaging. In each round, every task starts from the
shared parameters and trains on its own partition, and the results are averaged. A failed task is safe to retry.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscan.llm.gru import END, Adam, Gru
from shelfscan.llm.tables import low_disk_usage
from shelfscan.llm.words import (
    Words,
    counts_to_offsets,
    pack,
    slice_by_bytes,
    run_sums,
    mix64,
    unpack,
)
from shelfscan.operators.joins import skew_join
from shelfscan.sources.scratch import materialize

# A token is a 64-bit hash. Its lowest byte is the suffix class, a hash of the word's last two bytes.
_SUFFIX_CLASSES = 256
_END_TOKEN = 0

# A task with little text uses fewer parallel sequences, so that it still makes about this many gradient updates.
_UPDATES = 64

# Each task returns its parameters in chunks of this many values.
_PIECE_SIZE = 256
_PIECE_SCHEMA = pa.schema(
    {"piece": pa.int64(), "n_tokens": pa.int64(), "values": pa.binary()}
)


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters."""

    hidden: int = 16
    # Maximum number of words with their own network symbol.
    network_words: int = 4096
    # Maximum number of word counts shipped with the tasks. The rest are looked up by a join, with the same result.
    shipped_words: int = 2**19
    window: int = 24
    lanes: int = 512
    periods: int = 4
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The end token, then frequent `tokens` by descending count. The first `n_own` have their own network symbol."""

    tokens: np.ndarray
    counts: np.ndarray
    n_own: int
    # Per suffix class, the sum of count + 1 over words without their own symbol, plus 1 for unseen words.
    ending_totals: np.ndarray

    def symbols(self, tokens: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Map each token to its network symbol, given its index in `self.tokens` (-1 if absent)."""
        has_own_symbol = (indices >= 0) & (indices < self.n_own)
        return np.where(
            has_own_symbol, indices, self.n_own + (tokens & _SUFFIX_CLASSES - 1)
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and a DataFrame with the `count` of each training `token`."""

    network: Gru
    parameters: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    settings: ModelSettings


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, by the CRC-32 of `doc_id` as a string. A null id is hashed as empty."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds == fold


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of tokens and the offset of each text in it."""
    words = Words.of(texts, fold_case=True)
    suffixes = (
        words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << 8
        | words.data[words.ends - 1]
    )
    tokens = np.full(len(words.owners) + len(texts), _END_TOKEN, np.uint64)
    tokens[np.arange(len(words.owners)) + words.owners] = (
        words.hashes() << 8 | mix64(suffixes) >> 56
    )
    return tokens.view(np.int64), counts_to_offsets(words.counts + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.concatenate(
            [
                _tokenize(batch["text"][chunk])[0]
                for chunk in slice_by_bytes(batch["text"])
            ]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _build_vocabulary(counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    """Build the vocabulary using a count threshold from a histogram, to avoid collecting each task's top-k words."""
    words = counts.where(col("token") != _END_TOKEN).withColumn(
        "level", floor(8 * log2("count"))
    )
    capacity = settings.shipped_words
    min_level = math.inf
    for level, n_words in sorted(
        words.groupBy("level").agg(count("*")).collect(), reverse=True
    ):
        capacity -= n_words
        min_level = level if capacity >= 0 else min_level
    top_words = words.where(col("level") >= min_level).drop("level").toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])
    n_texts = (
        counts.where(col("token") == _END_TOKEN).select(F.sum("count")).first()[0] or 0
    )
    tokens = np.insert(top_words["token"].to_numpy(), END, _END_TOKEN)
    token_counts = np.insert(top_words["count"].to_numpy(), END, n_texts)

    n_own = min(len(tokens), settings.network_words + 1)
    totals = np.ones(_SUFFIX_CLASSES, np.int64)
    for suffix, total in (
        words.groupBy(pmod("token", lit(_SUFFIX_CLASSES)))
        .agg(F.sum(col("count") + 1))
        .collect()
    ):
        totals[suffix] += total
    np.subtract.at(totals, tokens[1:n_own] % _SUFFIX_CLASSES, token_counts[1:n_own] + 1)
    return Vocabulary(tokens, token_counts, n_own, totals)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    network: Gru,
    shared: np.ndarray,
    vocabulary: Vocabulary,
    settings: ModelSettings,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    parameters = shared.copy()
    optimizer = Adam(rate)
    n_tokens = 0
    index = pd.Index(vocabulary.tokens[: vocabulary.n_own])
    for batch in batches:
        token_chunks = (
            _tokenize(batch["text"][chunk])[0]
            for chunk in slice_by_bytes(batch["text"])
        )
        symbols = np.concatenate(
            [
                vocabulary.symbols(tokens, index.get_indexer(tokens))
                for tokens in token_chunks
            ]
        )
        n_sequences = min(
            settings.lanes, math.ceil(len(symbols) / (settings.window * _UPDATES))
        )
        network.train(parameters, optimizer, symbols, n_sequences, settings.window)
        n_tokens += len(symbols)
    chunks = pack(
        parameters,
        np.append(np.arange(0, len(parameters), _PIECE_SIZE), len(parameters)),
    )
    yield pa.record_batch(
        [np.arange(len(chunks)), np.full(len(chunks), n_tokens), chunks], _PIECE_SCHEMA
    )


def _average_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights, sums = Counter(), Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        weights[row["piece"]] += row["n_tokens"]
        sums[row["piece"]] += np.frombuffer(row["values"], np.float32) * np.float64(
            row["n_tokens"]
        )
    for chunk, weight in weights.items():
        yield pa.record_batch(
            [[chunk], [weight], [(sums[chunk] / weight).astype(np.float32).tobytes()]],
            _PIECE_SCHEMA,
        )


def _average_parameters(
    chunks: DataFrame, previous_parameters: np.ndarray
) -> np.ndarray:
    """Average task parameters weighted by token count. Executors average the chunks, so only one model is collected."""
    averages = (
        chunks.where("n_tokens > 0")
        .repartition("piece")
        .mapInArrow(_average_pieces, chunks.schema)
        .toArrow()
    )
    return (
        unpack(averages.sort_by("piece")["values"], np.float32)[0]
        if len(averages)
        else previous_parameters
    )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count and train on every token of `docs`. A null text yields only the end token, and rows are not deduplicated.

    With empty input, all words are unseen and the network keeps its initial parameters. Tasks train in parallel and
    are then averaged, so the result depends on the partitioning: the less text a task has, the less it learns.
    """
    with low_disk_usage(docs.sparkSession):
        counts = docs.select("text").mapInArrow(
            _count_tokens, "token bigint, count bigint"
        )
        counts = materialize(
            counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
        )
        n_tokens, n_distinct = counts.select(F.sum("count"), count("*")).first()
        vocabulary = _build_vocabulary(counts, settings)
        network = Gru(
            np.append(
                vocabulary.counts[: vocabulary.n_own] + 1, vocabulary.ending_totals
            ),
            settings.hidden,
        )
        parameters = network.initial(settings.seed)
        train = partial(
            _train_partition, network=network, vocabulary=vocabulary, settings=settings
        )
        for round_index in range(settings.periods):
            texts = docs.where(
                pmod(xxhash64("doc_id"), lit(settings.periods)) == round_index
            ).select("text")
            rate = settings.learning_rate * (1 - round_index / settings.periods)
            results = texts.mapInArrow(
                partial(train, shared=parameters, rate=rate),
                from_arrow_schema(_PIECE_SCHEMA),
            )
            parameters = _average_parameters(results, parameters)
    return LanguageModel(
        network, parameters, vocabulary, counts, n_tokens or 0, n_distinct, settings
    )


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    network: Gru,
    parameters: np.ndarray,
    vocabulary: Vocabulary,
    settings: ModelSettings,
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores, treating the `rare` tokens, whose counts are not shipped to the task, as unseen."""
    index = pd.Index(vocabulary.tokens)
    counts = np.append(vocabulary.counts, 0)
    log_counts = np.log10(counts + 1)
    # A symbol's probability is split among its words in proportion to count + 1. A word with its own symbol gets all.
    log_totals = np.append(
        log_counts[: vocabulary.n_own], np.log10(vocabulary.ending_totals)
    )

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        tokens, offsets = _tokenize(texts)
        indices = index.get_indexer(tokens)
        symbols = vocabulary.symbols(tokens, indices)
        token_log_counts = log_counts[indices]
        stats = {
            "n_tokens": np.diff(offsets),
            "n_known": run_sums(token_log_counts > 0, offsets),
            "log_counts": run_sums(token_log_counts, offsets),
            "log_shares": run_sums(token_log_counts - log_totals[symbols], offsets),
            "rare": pa.ListArray.from_arrays(
                counts_to_offsets(run_sums(indices < 0, offsets)), tokens[indices < 0]
            ),
        }
        return symbols, pa.record_batch(stats)

    for batch in batches:
        symbols, stats = zip(
            *(
                encode_texts(batch["text"][chunk])
                for chunk in slice_by_bytes(batch["text"])
            )
        )
        stats = pa.concat_batches(stats)
        log_probs = network.score(
            parameters, np.concatenate(symbols), settings.lanes, settings.window
        )
        log_symbols = run_sums(
            log_probs.astype(np.float64), counts_to_offsets(stats["n_tokens"])
        ) / math.log(10)
        yield stats.append_column("log_symbols", pa.array(log_symbols)).append_column(
            "doc_id", batch["doc_id"]
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

    Both scores are log10 probabilities of the full text, including its end token: `base_score` under an add-one
    smoothed unigram model with one bucket for all unseen words, and `score` under the network. A null text yields only
    the end token. Rows are scored independently, even with null or duplicate ids. A very long text is processed in a
    single task, one step per token. Empty input returns no rows, and other columns are dropped.
    """
    score = partial(
        _score_partition,
        network=model.network,
        parameters=model.parameters,
        vocabulary=model.vocabulary,
    )
    stats_schema = "n_tokens bigint, n_known bigint, log_counts double, log_shares double, rare array<bigint>"
    scored = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        partial(score, settings=model.settings),
        f"{stats_schema}, log_symbols double, doc_id bigint",
    )
    with low_disk_usage(docs.sparkSession):
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )
    rare = scored.select("row", explode("rare").alias("token")).join(
        model.counts, "token"
    )
    rare = rare.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        skew_join(scored.drop("rare"), rare, "row")
        .fillna(0, ["n_rare", "log_rare"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("n_rare")).alias("n_known"),
            (col("log_counts") + col("log_rare") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("log_symbols") + col("log_shares") + col("log_rare")).alias("score"),
        )
    )
