"""Exact top-k maximum inner product search between two sets of non-negative sparse vectors (Ram and Gray, 2012).

Each set is indexed as a tree whose nodes store the element-wise maximum of their descendants. The inner product of two
nodes is then an upper bound on every score between their vectors. If it is below the lowest k-th score among the query
node's queries, the document node cannot improve any of their results, and the node pair is pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfscan.llm.words import counts_to_offsets, positions_in_runs, run_sums

FAN_OUT = 8

_UNREACHABLE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format, with `terms` in ascending order within each row."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices of the given rows and the number of entries per row."""
        starts = self.offsets[rows]
        counts = self.offsets[rows + 1] - starts
        return np.repeat(starts, counts) + positions_in_runs(counts), counts

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        indices, counts = self.entries(rows)
        return SparseRows(
            self.terms[indices], self.values[indices], counts_to_offsets(counts)
        )

    def maxima(self) -> SparseRows:
        """Return the element-wise maximum of each group of `FAN_OUT` consecutive rows."""
        keys = (
            np.repeat(np.arange(len(self)) // FAN_OUT, np.diff(self.offsets)) << 32
            | self.terms
        )
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        n_parents = -(-len(self) // FAN_OUT)
        offsets = np.searchsorted(keys, np.arange(n_parents + 1) << 32)
        return SparseRows(
            keys & 0xFFFFFFFF,
            np.maximum.reduceat(self.values[order], group_starts),
            offsets,
        )


@dataclass(frozen=True)
class MaxTree:
    """A tree of element-wise maxima, with `levels` from leaves to root. Node n's children start at `FAN_OUT` * n."""

    levels: list[SparseRows]
    rows: np.ndarray  # input row index of each leaf

    @classmethod
    def of(cls, vectors: SparseRows, term_bits: np.ndarray) -> MaxTree:
        """Build a tree, sorting vectors by term bitmask so that similar ones are adjacent and the bounds stay tight."""
        rows = np.lexsort(
            (
                np.diff(vectors.offsets),
                run_sums(term_bits[vectors.terms], vectors.offsets),
            )
        )
        levels = [vectors.take(rows)]
        while len(levels) == 1 or len(levels[-1]) > 1:
            levels.append(levels[-1].maxima())
        return cls(levels, rows)


def assign_frequent_term_bits(frequencies: np.ndarray) -> np.ndarray:
    """Assign one bit to each of the 64 most frequent terms, most significant bit first. All other terms get 0."""
    top_terms = np.argsort(-frequencies, kind="stable")[:64]
    bits = np.zeros(len(frequencies), np.uint64)
    bits[top_terms] = np.uint64(2**63) >> np.arange(len(top_terms), dtype=np.uint64)
    return bits


class DualTreeSearch:
    """Tracks the running top-k documents per query across any number of document trees.

    `floors` are known lower bounds on each query's final k-th score. Only positive scores count. Ties are broken by
    ascending id, nulls last. `scored_pairs` counts the pairs that were not pruned.
    """

    def __init__(self, queries: MaxTree, n_terms: int, k: int, floors: np.ndarray):
        self._queries, self.scored_pairs = queries, 0
        # Sort keys per query and rank, in `lexsort` order: id, null-id flag, negated score.
        self._best = np.zeros((3, len(queries.rows), k), np.int64)
        self._children = np.zeros((n_terms, FAN_OUT), np.int64)
        self._has_term = np.zeros(n_terms, bool)
        self._weakest = [
            np.full(-(-len(level) // FAN_OUT) * FAN_OUT, _UNREACHABLE)
            for level in queries.levels
        ]
        self._demand(np.arange(len(queries.rows)), np.maximum(floors[queries.rows], 1))

    def search(
        self, documents: MaxTree, ids: np.ndarray, id_is_null: np.ndarray
    ) -> None:
        """Search one document tree and update the top-k results."""
        keys = np.stack([ids, id_is_null])[:, documents.rows]
        self._visit(
            documents,
            keys,
            len(documents.levels) - 1,
            0,
            len(self._weakest) - 1,
            np.zeros(1, np.int64),
        )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the current top-k results as arrays of query index, document id, null-id flag and score."""
        leaves, ranks = np.nonzero(self._best[2])
        ids, id_is_null, neg_scores = self._best[:, leaves, ranks]
        return self._queries.rows[leaves], ids, id_is_null.astype(bool), -neg_scores

    def _visit(
        self,
        tree: MaxTree,
        keys: np.ndarray,
        level: int,
        node: int,
        height: int,
        queries: np.ndarray,
    ) -> None:
        """Recursively search the children of a document node for the given query nodes at `height`.

        The query tree is descended ahead of the document tree, so individual queries can still prune the lowest nodes.
        """
        start = node * FAN_OUT
        self.scored_pairs += len(queries) * FAN_OUT ** (height + 1) if level == 1 else 0
        height, queries, bounds = self._open_pairs(
            tree.levels[level - 1], start, height, queries, max(level - 2, 0)
        )
        if not len(queries):
            return
        if level == 1:
            self._keep(queries, bounds, keys[:, start : start + FAN_OUT])
            return
        # Visit the most promising child first, since its results raise the pruning thresholds for the others.
        for child in np.argsort(
            -(bounds / self._weakest[height][queries, None]).sum(axis=0)
        ).tolist():
            if len(
                active_queries := queries[
                    bounds[:, child] >= self._weakest[height][queries]
                ]
            ):
                self._visit(
                    tree, keys, level - 1, start + child, height, active_queries
                )

    def _open_pairs(
        self,
        level: SparseRows,
        start: int,
        height: int,
        queries: np.ndarray,
        min_height: int,
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Expand query nodes to `min_height`, pruning those that no document node in the group at `start` improves."""
        offsets = level.offsets[start : start + FAN_OUT + 1]
        terms = level.terms[offsets[0] : offsets[-1]]
        n_children = len(offsets) - 1
        children = np.repeat(np.arange(n_children), np.diff(offsets))
        self._children[terms, children], self._has_term[terms] = (
            level.values[offsets[0] : offsets[-1]],
            True,
        )
        while True:
            bounds = self._products(self._queries.levels[height], queries)[
                :, :n_children
            ]
            is_active = bounds.max(axis=1) >= self._weakest[height][queries]
            if height <= min_height:
                break
            height -= 1
            queries = (queries[is_active, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            queries = queries[queries < len(self._queries.levels[height])]
        self._children[terms, children], self._has_term[terms] = 0, False
        return height, queries[is_active], bounds[is_active]

    def _products(self, level: SparseRows, nodes: np.ndarray) -> np.ndarray:
        indices, counts = level.entries(nodes)
        shared = np.flatnonzero(self._has_term[level.terms[indices]])
        indices = indices[shared]
        row_ids = np.repeat(np.arange(len(nodes)), counts)[shared]
        row_starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
        products = np.zeros((len(nodes), FAN_OUT), np.int64)
        weighted = (
            self._children.take(level.terms[indices], axis=0)
            * level.values[indices, None]
        )
        products[row_ids[row_starts]] = np.add.reduceat(weighted, row_starts)
        return products

    def _keep(self, queries: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        candidates = np.stack(
            [*np.broadcast_to(keys[:, None], (2, *scores.shape)), -scores]
        )
        merged = np.concatenate([self._best[:, queries], candidates], axis=2)
        top_k = np.take_along_axis(
            merged, np.lexsort(merged)[None, :, : self._best.shape[2]], axis=2
        )
        self._best[:, queries] = top_k
        self._demand(queries, np.maximum(self._weakest[0][queries], -top_k[2, :, -1]))

    def _demand(self, queries: np.ndarray, thresholds: np.ndarray) -> None:
        """Set the pruning thresholds of the given queries and propagate the minimum to their ancestors."""
        self._weakest[0][queries] = thresholds
        for child_thresholds, parent_thresholds in zip(
            self._weakest, self._weakest[1:]
        ):
            queries = queries // FAN_OUT
            parent_thresholds[queries] = child_thresholds.reshape(-1, FAN_OUT)[
                queries
            ].min(axis=1)
