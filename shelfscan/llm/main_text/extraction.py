"""Train the node classifier and decode its scores into the main text of each page.

A node is content if its subtree contains any main text. The classifier scores nodes independently, so its predictions
can be inconsistent. Decoding finds the most probable labeling in which a node is content only if its parent is, and
an element only if at least one of its children is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shelfscan.llm.main_text.boosting import BoostedTrees, fit_trees
from shelfscan.llm.main_text.dom import parse
from shelfscan.llm.main_text.features import Forest, node_features
from shelfscan.llm.main_text.layouts import MAIN_LETTER, generate_synthetic_page
from shelfscan.llm.main_text.marks import BOILERPLATE, FLAGS
from shelfscan.llm.tables import unwrap_rows, wrap_rows
from shelfscan.llm.words import pack, slice_by_bytes, unpack


@dataclass(frozen=True)
class TrainingSample:
    """Size limits for the training set. At most (pages + practice_pages) * nodes_per_page rows are collected."""

    pages: int = 200
    practice_pages: int = 1000
    nodes_per_page: int = 48


def _sample_examples(
    forest: Forest, labels: np.ndarray, eligible: np.ndarray | bool, per_page: int
) -> pa.RecordBatch:
    """Sample up to `per_page` eligible nodes with text from each page, and return their features and labels."""
    nodes = np.flatnonzero(eligible & (forest.upwards(forest.chars) > 0))
    nodes_by_page = np.split(nodes, np.searchsorted(nodes, forest.offsets[1:-1]))
    nodes = np.concatenate(
        [
            np.random.default_rng(len(group)).permutation(group)[:per_page]
            for group in nodes_by_page
        ]
    )
    features = node_features(forest)[:, nodes].T
    packed = pack(features.ravel(), np.arange(len(nodes) + 1) * features.shape[1])
    return pa.record_batch({"features": packed, "label": labels[nodes]})


def _generate_crawl_examples(
    batches: Iterator[pa.RecordBatch], per_page: int
) -> Iterator[pa.RecordBatch]:
    """Generate weakly labeled examples: main text is inside a page's only `article` and outside any boilerplate.

    A keyword in an id, or the name of an inline element, is an unreliable signal, so those nodes are excluded.
    """
    for html in (
        batch["html"][chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["html"])
    ):
        forest = Forest([parse(page) for page in html.to_pylist()])
        inherited = forest.downwards(forest.marks, np.bitwise_or)
        in_article_body = (inherited & FLAGS["article"] > 0) & (
            inherited & (BOILERPLATE | FLAGS["form"]) == 0
        )
        labels = forest.upwards(forest.is_text & in_article_body) > 0
        has_single_article = labels & (
            forest.upwards(in_article_body & forest.has(FLAGS["article"])) == 1
        )
        is_ambiguous = inherited & (FLAGS["id_word"] | FLAGS["inline"]) > 0
        yield _sample_examples(
            forest, labels, has_single_article[forest.roots] & ~is_ambiguous, per_page
        )


def _generate_synthetic_examples(
    batches: Iterator[pa.RecordBatch], per_page: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = Forest(
            [parse(generate_synthetic_page(seed)) for seed in batch["id"].to_pylist()]
        )
        is_main = forest.is_text & [
            content.startswith(MAIN_LETTER) for content in forest.contents
        ]
        yield _sample_examples(forest, forest.upwards(is_main) > 0, True, per_page)


def train_extractor(
    pages: DataFrame, sample: TrainingSample = TrainingSample()
) -> BoostedTrees:
    """Fit the node classifier on synthetic pages and a hash-based sample of `pages`, without manual labels.

    Sampled pages are used only if their markup identifies the article, so any input works, even an empty DataFrame.
    """
    schema = "features binary, label boolean"
    per_page = sample.nodes_per_page
    key = pmod(xxhash64("page_id", "url"), lit(2**40)) / 2**40
    sampled = (
        pages.filter(key < 1.5 * sample.pages / max(pages.count(), 1))
        .orderBy(key, "html")
        .limit(sample.pages)
    )
    crawl_pages = sampled.select(make_valid_utf8("html").alias("html"))
    synthetic_seeds = pages.sparkSession.range(sample.practice_pages)
    examples = crawl_pages.mapInArrow(
        partial(_generate_crawl_examples, per_page=per_page), schema
    ).unionByName(
        synthetic_seeds.mapInArrow(
            partial(_generate_synthetic_examples, per_page=per_page), schema
        )
    )
    examples = examples.toArrow().sort_by(
        [("features", "ascending"), ("label", "ascending")]
    )
    features = unpack(examples["features"], np.float32)[0].reshape(len(examples), -1)
    return fit_trees(np.ascontiguousarray(features.T), examples["label"].to_numpy())


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Select the consistent set of content nodes that maximizes total log odds, by dynamic programming on each tree."""
    # Track the best total for each node's subtree given that the node is content, and the maximum over its children.
    gain = log_odds.copy()
    best_child_gain = np.where(forest.is_text, 0, -np.inf)
    roots = forest.offsets[:-1]
    for level in reversed(forest.levels):
        gain[level] += np.minimum(best_child_gain[level], 0)
        np.add.at(gain, forest.parents[level], np.maximum(gain[level], 0))
        np.maximum.at(best_child_gain, forest.parents[level], gain[level])
    gain[roots] += np.minimum(best_child_gain[roots], 0)

    selected = gain > 0
    best_children = np.flatnonzero(
        (gain == best_child_gain[forest.parents]) & (forest.depths > 0)
    )
    selected[
        best_children[np.unique(forest.parents[best_children], return_index=True)[1]]
    ] = True
    return forest.downwards(selected, np.logical_and)


def _extract_main_texts(pages: pa.Array, model: BoostedTrees) -> list[str]:
    forest = Forest([parse(page) for page in pages.to_pylist()])
    selected = np.flatnonzero(
        decode(forest, model.log_odds(node_features(forest))) & forest.is_text
    )
    # Join consecutive selected text nodes with the strongest separator between them: newline, then space, then none.
    separators = np.array(forest.separators)
    has_newline, has_space = (
        np.diff(np.cumsum(separators == sep)[selected], prepend=0) > 0 for sep in "\n "
    )
    prefixes = np.select([has_newline, has_space], ["\n", " "], "").tolist()
    texts = [
        prefix + forest.contents[node]
        for prefix, node in zip(prefixes, selected.tolist())
    ]
    return [
        "".join(texts[start:end])[1:]
        for start, end in pairwise(np.searchsorted(selected, forest.offsets))
    ]


def with_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the main `text` of each `html` page, one line per block in document order, and its length as `n_chars`.

    Length is in code points. A null page, or one without main text, yields an empty string. Rows are processed
    independently, so ids and duplicates have no effect, and empty input stays empty. Very long pages are parsed in
    full, using up to 2 KB per node. Existing `text` and `n_chars` columns are overwritten.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(_extract_main_texts(html[chunk], model), pa.string())
                for chunk in slice_by_bytes(html)
            ]
        )

    extracted = wrap_rows(pages, text=main_text(make_valid_utf8("html")))
    return unwrap_rows(
        extracted.withColumn("n_chars", length("text").cast("bigint")),
        ["text", "n_chars"],
    )
