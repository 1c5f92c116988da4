"""Tests for quality signals, smoothed host failure rates and document filtering."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfscan.llm import queries
from shelfscan.llm.quality import (
    extract_domain,
    drop_low_quality,
    evaluate_hosts,
    evaluate_documents,
)
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents,
    get_executed_plan,
    random_text,
    table,
    with_clashing_columns,
)


def reference_signals(text: str | None) -> tuple[int, ...]:
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_on_sample_corpus(spark, sample):
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.host_quality(spark, sample).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: reference_signals(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    labels = dict(
        queries.read_table(spark, sample, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_signals_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n\n \n",
        "a b c",
        "a b c",
        "a a a a",
        "é\xa0😀 <b>\r\né\xa0😀 <b>\né\xa0😀 <b>",
    ]
    texts += [random_text(1, 150_000) + " " + random_text(1, 10)]
    rows = (
        evaluate_documents(make_documents(spark, enumerate(texts)), col("source"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:6] for row in rows] == [reference_signals(text) for text in texts]
    assert [row.kept for row in rows] == [False] * 7 + [True]


@pytest.fixture
def hosts(spark):
    """Build a corpus with a fixed number of failing and passing documents per host."""
    doc_counts = {f"fine{i}": (2 + i % 4, 36) for i in range(24)}
    doc_counts |= {"spam": (36, 4), "unlucky": (2, 1), None: (30, 1)}
    rows = [
        (text, host)
        for host, (n_failing, n_passing) in doc_counts.items()
        for text in ["stub"] * n_failing + [random_text(1, 60)] * n_passing
    ]
    return make_documents(spark, ((doc_id, *row) for doc_id, row in enumerate(rows)))


def test_drops_passing_documents_only_for_hosts_with_enough_failures(hosts):
    rows = {
        row.host: row
        for row in evaluate_documents(hosts, col("source"))
        .filter("NOT rule_failed")
        .collect()
    }
    assert {host for host, row in rows.items() if not row.kept} == {"spam"}
    assert 0.7 < rows["spam"].host_rate < 36 / 40
    assert 0.15 < rows["unlucky"].host_rate < 0.5
    assert 2 / 38 < rows["fine0"].host_rate < 0.1
    assert rows[None].host_rate is None


def reference_prior(host_counts: Counter) -> tuple[float, float]:
    """Fit alpha and beta to host counts keyed by (documents, failures), hill climbing the beta-binomial likelihood."""

    def log_likelihood(prior: tuple[float, float]) -> float:
        def log_beta(a: float, b: float) -> float:
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        return sum(
            m * (log_beta(prior[0] + k, prior[1] + n - k) - log_beta(*prior))
            for (n, k), m in host_counts.items()
        )

    prior, step = (1.0, 1.0), 2.0
    while step > 1 + 1e-7:
        candidates = [
            (prior[0] * step**a, prior[1] * step**b)
            for a in (0, -1, 1)
            for b in (0, -1, 1)
        ]
        prior, step = (
            (best, step)
            if (best := max(candidates, key=log_likelihood)) != prior
            else (prior, math.sqrt(step))
        )
    return prior


@pytest.mark.parametrize("n_tiny", [0, 2000, 100_000])
def test_rejects_spam_host_despite_long_tail_of_tiny_hosts(spark, n_tiny):
    hosts = [(1000, 950), *((200, 6 + i % 9) for i in range(20))]
    hosts += [(1, int(i % 20 == 0)) for i in range(n_tiny)]
    rows = [
        (host, 1 if i < failures else 60)
        for host, (size, failures) in enumerate(hosts)
        for i in range(size)
    ]
    clean_signal_exprs = "5 * n_words AS word_chars, 0 AS n_symbols, 0 AS n_dup_lines, 0 AS n_repeat_words, 1 AS n_lines"
    signals_df = table(spark, "host bigint, n_words bigint", rows).selectExpr(
        "*", *clean_signal_exprs.split(", ")
    )

    verdicts = (
        evaluate_hosts(signals_df)
        .select("host", "any_rate", "host_rejected")
        .toArrow()
        .sort_by("host")
    )

    alpha, beta = reference_prior(Counter(hosts))
    expected = [(failures + alpha) / (size + alpha + beta) for size, failures in hosts]
    assert verdicts["any_rate"].to_pylist() == pytest.approx(expected, abs=1e-4)
    assert verdicts["host_rejected"].to_pylist() == [True] + [False] * (len(hosts) - 1)


def test_repetition_threshold_allows_exactly_half_of_words(spark):
    texts = [
        f"{random_text(1, 15)} {random_text(2, n_unique)} {random_text(1, 15)}"
        for n_unique in (30, 29)
    ]
    rows = (
        evaluate_documents(make_documents(spark, enumerate(texts)), col("source"))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_words, row.n_repeat_words, row.base_failed) for row in rows] == [
        (60, 30, False),
        (59, 30, True),
    ]


def test_filter_keeps_passing_rows_without_shuffling_text(hosts):
    filtered_df = drop_low_quality(with_clashing_columns(hosts), col("source"))
    expected_df = (
        evaluate_documents(hosts, col("source")).filter("kept").select("doc_id")
    )
    assert sorted(filtered_df.select("doc_id").collect()) == sorted(
        expected_df.collect()
    )
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert_input_columns_preserved(filtered_df)


@pytest.mark.parametrize("sources", [["only"], ["one", "other"], [None]])
def test_hosts_with_identical_failure_rates_are_not_rejected(spark, sources):
    rows = [
        (None, text, source)
        for source in sources
        for text in [None] * 30 + [random_text(1, 50)] * 2
    ]
    assert drop_low_quality(
        make_documents(spark, rows), col("source")
    ).count() == 2 * len(sources)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents(spark, []), col("source")).count() == 0


def test_extracts_domain_from_url(spark):
    urls_df = table(
        spark,
        "url string",
        [("https://WWW.Example.org/a",), ("http://m.b.example.net:80",), ("a b",), ()],
    )
    assert [row[0] for row in urls_df.select(extract_domain(col("url"))).collect()] == [
        "example.org",
        "b.example.net",
        None,
        None,
    ]
