"""Rule-based quality filtering for documents and their hosts.

If a host publishes mostly low-quality documents, its other documents are rejected too. Raw failure rates are noisy for
hosts with few documents, so rates are shrunk towards a beta prior fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sqrt,
    try_parse_url,
)

from shelfscan.llm.beta_prior import BetaPrior, fit_beta_prior
from shelfscan.llm.tables import low_disk_usage, unwrap_rows, wrap_rows
from shelfscan.llm.words import (
    Words,
    slice_by_bytes,
    run_sums,
    salt_hashes,
    span_hashes,
)
from shelfscan.operators.sizes import broadcast_if_small
from shelfscan.sources.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Characters that are common in markup, menus and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2, 12)
    # A host is rejected if its shrunk failure rate exceeds `max_host_rate` and is more than `host_deviations`
    # standard deviations above the prior mean.
    max_host_rate: float = 0.5
    host_deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the `SIGNALS` columns. `any` is true if at least one rule fails."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        failures = {
            "short": n_words < self.min_words,
            "repetitive": col("n_repeat_words") > self.max_repeated_share * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return failures | {"any": greatest(*failures.values())}


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = words.window_starts(_REPEAT_WIDTH)
    ngram_hashes = salt_hashes(
        span_hashes(words.hashes(), starts, starts + _REPEAT_WIDTH),
        words.owners[starts],
    )
    order = np.argsort(ngram_hashes)
    duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    covered = np.zeros(len(words.owners), bool)
    covered[repeat_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return run_sums(covered, words.offsets)


def _line_counts(text: bytes | None) -> tuple[int, int]:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_chunk_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    continuation_bytes = run_sums(words.data & 0xC0 == 0x80, words.byte_offsets)
    word_chars = run_sums(words.ends - words.starts, words.offsets) - continuation_bytes
    symbols = run_sums(
        np.logical_or.reduce([words.data == symbol for symbol in _SYMBOLS]),
        words.byte_offsets,
    )
    lines, duplicate_lines = np.array(
        [_line_counts(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    ).T
    signals = [
        words.counts,
        word_chars,
        symbols,
        duplicate_lines,
        _count_repeated_words(words),
        lines,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(signal, pa.int64()) for signal in signals], SIGNALS
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_chunk_signals(texts[chunk]) for chunk in slice_by_bytes(texts)]
    )


def text_signals(text: Column) -> Column:
    """Return a struct of `SIGNALS` computed over the full text. All fields are 0 for null.

    The fields count words, code points in words, symbols, non-blank lines that duplicate an earlier line, words
    covered by a repeated trigram, and non-blank lines.
    """
    signals_udf = arrow_udf(
        _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter and again for the projection.
    return signals_udf.asNondeterministic()(text)


def extract_domain(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading `www.` or `m.`, or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def _fit_priors(hosts: DataFrame, rules: Collection[str]) -> dict[str, BetaPrior]:
    """Fit a beta prior for each rule across all hosts.

    Only histograms of the per-host counts are collected to the driver. For n documents the counts sum to at most n,
    so a histogram has fewer than sqrt(2 * n) + 1 entries: about 250,000 for 30 billion documents.
    """
    counts = {"trials": col("n_documents")}
    for rule in rules:
        failures = col(f"{rule}_failures")
        counts |= {
            f"{rule} failures": failures,
            f"{rule} successes": counts["trials"] - failures,
        }
    hist_table = (
        hosts.select(posexplode(array(*counts.values())))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    positions, *entries = (
        column.to_numpy() for column in hist_table.sort_by("col").columns
    )
    hist = {
        name: np.array(entries, np.float64)[:, positions == pos]
        for pos, name in enumerate(counts)
    }
    return {
        rule: fit_beta_prior(
            hist["trials"], hist[f"{rule} failures"], hist[f"{rule} successes"]
        )
        for rule in rules
    }


def evaluate_hosts(
    signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate per-document `SIGNALS` into one row per non-null `host`.

    Returns `n_documents`, each rule's `<rule>_failures` and shrunk `<rule>_rate`, and `host_rejected`. Only outliers
    are rejected, so no host is rejected if the corpus has a single host or all hosts have similar failure rates.
    """
    failures = rules.failures()
    counts = [
        count_if(failed).alias(f"{rule}_failures") for rule, failed in failures.items()
    ]
    hosts = (
        signals.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_documents"), *counts)
    )
    hosts = materialize(hosts, "hosts")
    n_docs = col("n_documents")

    priors = _fit_priors(hosts, failures)
    for rule, prior in priors.items():
        shrunk_rate = (col(f"{rule}_failures") + prior.mean * prior.strength) / (
            n_docs + prior.strength
        )
        hosts = hosts.withColumn(f"{rule}_rate", shrunk_rate)

    rate, prior = col("any_rate"), priors["any"]
    is_outlier = (
        rate
        - rules.host_deviations
        * sqrt(rate * (1 - rate) / (n_docs + prior.strength + 1))
        > prior.mean
    )
    return hosts.withColumn("host_rejected", (rate > rules.max_host_rate) & is_outlier)


def evaluate_documents(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of `docs` in a single pass over the texts.

    Returns only `doc_id`, the `SIGNALS`, `base_failed` (too short or repetitive), `rule_failed` (any rule), `host`,
    the shrunk `host_rate`, `host_rejected`, and `kept` (both the document and its host pass).

    A null or empty text fails as too short, and a value exactly at a threshold passes. Documents without a host skip
    the host check. Duplicate rows are counted and evaluated separately, and empty input produces empty output. Very
    long texts are not truncated and use roughly 30 times their size in memory.
    """
    with low_disk_usage(docs.sparkSession):
        with_signals = docs.select(
            "doc_id", host.alias("host"), text_signals(col("text")).alias("signals")
        )
        signals = materialize(
            with_signals.select("doc_id", "host", "signals.*"), "signals"
        )
        hosts = evaluate_hosts(signals, rules).select(
            "host", col("any_rate").alias("host_rate"), "host_rejected"
        )
    failures = rules.failures()
    host_rejected = coalesce("host_rejected", lit(False))
    return signals.join(broadcast_if_small(hosts), "host", "left").select(
        "doc_id",
        *SIGNALS,
        (failures["short"] | failures["repetitive"]).alias("base_failed"),
        failures["any"].alias("rule_failed"),
        "host",
        "host_rate",
        host_rejected.alias("host_rejected"),
        (~failures["any"] & ~host_rejected).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the full rows that `evaluate_documents` keeps. Signals are computed twice to avoid shuffling the texts."""
    signals = wrap_rows(docs, host=host, signals=text_signals(col("text"))).select(
        "row", "host", "signals.*"
    )
    with low_disk_usage(docs.sparkSession):
        rejected = evaluate_hosts(signals, rules).filter("host_rejected").select("host")
    return unwrap_rows(
        signals.filter(~rules.failures()["any"]).join(
            broadcast_if_small(rejected), "host", "left_anti"
        )
    )
