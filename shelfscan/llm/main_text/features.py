"""Vectorized node feature extraction over a batch of DOM trees."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from shelfscan.llm.main_text.dom import Tree
from shelfscan.llm.main_text.marks import BOILERPLATE, HEADINGS, MAIN, FLAGS
from shelfscan.llm.words import counts_to_offsets


class Forest:
    """A batch of trees flattened into consecutively indexed nodes, with level-by-level traversals."""

    def __init__(self, trees: Sequence[Tree]):
        sizes = [len(tree.tags) for tree in trees]
        self.offsets = counts_to_offsets(sizes)
        self.roots = np.repeat(self.offsets[:-1], sizes)
        self.parents = self.roots + np.fromiter(
            chain.from_iterable(tree.parents for tree in trees), np.int64
        )
        self.contents = list(chain.from_iterable(tree.contents for tree in trees))
        self.link_chars = np.fromiter(
            chain.from_iterable(tree.link_chars for tree in trees), np.int64
        )
        self.separators = list(chain.from_iterable(tree.separators for tree in trees))
        self.marks = np.fromiter(
            chain.from_iterable(tree.marks for tree in trees), np.int64
        )
        self.is_text = self.has(FLAGS["text"])
        self.chars = np.fromiter(map(len, self.contents), np.int64)

        depths = [0] * len(self.parents)
        for node, parent in enumerate(self.parents.tolist()):
            depths[node] = depths[parent] + (parent != node)
        self.depths = np.array(depths)
        # Non-root nodes, grouped by depth.
        self.levels = np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]

    def has(self, flags: int) -> np.ndarray:
        """Return a mask of the nodes that have any of the given flags."""
        return self.marks & flags > 0

    def upwards(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate values bottom-up over each node and its descendants."""
        values = values.astype(np.float64)
        for level in reversed(self.levels):
            combine.at(values, self.parents[level], values[level])
        return values

    def downwards(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate values top-down over each node and its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in `mask`, or -1 if there is none."""
        return self.downwards(np.where(mask, np.arange(len(mask)), -1), np.maximum)

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's direct children."""
        return np.bincount(self.parents, values * (self.depths > 0), len(self.parents))


def _subtree_features(
    forest: Forest, chars: np.ndarray, non_link_chars: np.ndarray
) -> dict[str, np.ndarray]:
    n_blocks = forest.upwards(forest.is_text)
    n_elements = forest.upwards(~forest.is_text)
    paragraph_chars = forest.over_children(
        non_link_chars * forest.has(FLAGS["paragraph"] | FLAGS["text"])
    )
    max_paragraph_chars = forest.upwards(paragraph_chars, np.maximum)
    return {
        "chars": chars,
        "blocks": n_blocks,
        "link_density": 1 - non_link_chars / np.maximum(chars, 1),
        "chars_per_element": chars / (n_elements + 1),
        "chars_per_block": chars / np.maximum(n_blocks, 1),
        "share_of_page": non_link_chars / np.maximum(non_link_chars[forest.roots], 1),
        "share_in_own_paragraphs": paragraph_chars / np.maximum(non_link_chars, 1),
        "densest_to_that_of_page": max_paragraph_chars
        / np.maximum(max_paragraph_chars[forest.roots], 1),
        "headlines": forest.upwards(forest.has(FLAGS["headline"])),
        "articles": forest.upwards(forest.has(FLAGS["article"])),
        "furniture_inside": forest.upwards(forest.has(BOILERPLATE | FLAGS["form"])),
    }


def _sibling_features(
    forest: Forest, chars: np.ndarray, link_density: np.ndarray
) -> dict[str, np.ndarray]:
    nodes = np.flatnonzero(forest.depths > 0)
    nodes = nodes[np.argsort(forest.parents[nodes], kind="stable")]
    parents = forest.parents[nodes]
    position = np.zeros(len(chars))
    prev_sibling = np.full(len(chars), -1)
    next_sibling = np.full(len(chars), -1)
    position[nodes] = np.arange(len(nodes)) - np.searchsorted(parents, parents)
    pairs = np.flatnonzero(np.diff(parents) == 0)
    prev_sibling[nodes[pairs + 1]], next_sibling[nodes[pairs]] = (
        nodes[pairs],
        nodes[pairs + 1],
    )
    n_siblings = np.maximum(forest.over_children(np.ones(len(chars))), 1)[
        forest.parents
    ]
    return {
        "siblings": n_siblings,
        "place_among_siblings": position / n_siblings,
        "chars_to_mean_of_siblings": chars
        * n_siblings
        / np.maximum(chars[forest.parents], 1),
        "paragraphs_among_siblings": forest.over_children(
            forest.has(FLAGS["paragraph"])
        )[forest.parents]
        / n_siblings,
        "link_density_before": np.append(link_density, -1)[prev_sibling],
        "link_density_after": np.append(link_density, -1)[next_sibling],
    }


def _ancestor_features(
    forest: Forest, subtree: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    page_share = np.append(subtree["share_of_page"], -1)
    has_headline = subtree["headlines"] > 0
    # Exclude wrappers of the whole article, which may be named after an adjacent sidebar or be one large form.
    boilerplate = forest.nearest(
        forest.has(BOILERPLATE | FLAGS["form"])
        & ~(has_headline & (page_share[:-1] > 0.25))
    )
    main = forest.nearest(forest.has(MAIN))
    container = forest.nearest(has_headline)
    cumulative_headlines = np.cumsum(forest.has(FLAGS["headline"]))
    return {
        "depth": forest.depths,
        "share_of_nearest_furniture": page_share[boilerplate],
        "share_of_nearest_main": page_share[main],
        "main_is_nearer": np.sign(main - boilerplate),
        "steps_to_headline": np.where(
            container < 0, -1, forest.depths - forest.depths[container] - forest.is_text
        ),
        "paragraphs_at_headline": np.append(subtree["share_in_own_paragraphs"], -1)[
            container
        ],
        "headlines_before": cumulative_headlines - cumulative_headlines[forest.roots],
        "articles_on_page": subtree["articles"][forest.roots],
        "headlines_on_page": subtree["headlines"][forest.roots],
        "most_links_above": forest.downwards(
            subtree["link_density"] * ~has_headline * (forest.depths > 0), np.maximum
        ),
    }


def _story_features(
    forest: Forest, subtree: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute each node's position relative to a *story*: the smallest element containing a headline and body text."""
    is_plain_text = forest.is_text & (2 * forest.link_chars < forest.chars)
    in_heading = forest.has(HEADINGS)[forest.parents]
    n_headlines = forest.upwards(
        is_plain_text & forest.has(FLAGS["headline"])[forest.parents]
    )
    contains_story = (n_headlines > 0) & (
        forest.upwards(is_plain_text & ~in_heading) > 0
    )
    is_story = contains_story & (forest.over_children(contains_story) == 0)
    # Comments and teasers appear as sequences of containers, each with a few text blocks.
    is_container = (
        (subtree["blocks"] > 1)
        & ~contains_story
        & ~forest.has(FLAGS["list"] | FLAGS["table"])
    )
    return {
        "holds_story": contains_story,
        "in_story": forest.nearest(is_story) >= 0,
        "stories_on_page": forest.upwards(is_story)[forest.roots],
        "share_of_stories": forest.upwards(is_story * subtree["share_of_page"])[
            forest.roots
        ],
        "boxes_above": forest.downwards(is_container.astype(np.int64), np.add),
    }


def _naming_features(forest: Forest, chars: np.ndarray) -> dict[str, np.ndarray]:
    """Compute features for boilerplate keywords that may be false positives: on article sections or inline phrases."""
    starts_with_heading = np.roll(
        forest.has(HEADINGS) & (forest.parents == np.arange(len(chars)) - 1), -1
    )
    content_flags = (
        HEADINGS
        | FLAGS["section"]
        | FLAGS["paragraph"]
        | FLAGS["list"]
        | FLAGS["table"]
    )
    # An article section has its text in paragraphs, whereas a comment thread has it in nested containers.
    container_chars = forest.over_children(
        chars * ~forest.has(content_flags | FLAGS["text"] | FLAGS["inline"])
    )
    is_content_block = forest.has(content_flags) | starts_with_heading
    has_id_keyword = forest.has(FLAGS["id_word"])
    container_share = np.append(container_chars / np.maximum(chars, 1), -1)
    is_phrase = forest.has(FLAGS["inline"]) & (
        forest.over_children(forest.is_text)[forest.parents] > 0
    )
    is_phrase &= ~forest.has(FLAGS["advert"] | FLAGS["hidden"])
    return {
        "in_anchored_part": forest.nearest(has_id_keyword & is_content_block) >= 0,
        "boxed_share_of_anchored_part": container_share[
            forest.nearest(has_id_keyword & is_content_block)
        ],
        "boxed_share_of_section": container_share[
            forest.nearest(forest.has(FLAGS["section"]))
        ],
        "in_box_with_id_word": forest.nearest(has_id_keyword & ~is_content_block) >= 0,
        "in_named_phrase": forest.nearest(is_phrase) >= 0,
        "in_other_inline": forest.nearest(forest.has(FLAGS["inline"]) & ~is_phrase)
        >= 0,
    }


def node_features(forest: Forest) -> np.ndarray:
    """Build the (feature, node) matrix of subtree densities, sibling statistics, depth, tags and tokens."""
    chars = forest.upwards(forest.chars)
    non_link_chars = forest.upwards(forest.chars - forest.link_chars)
    subtree = _subtree_features(forest, chars, non_link_chars)
    siblings = _sibling_features(forest, chars, subtree["link_density"])
    context_keys = "chars_per_block link_density share_of_page share_in_own_paragraphs densest_to_that_of_page".split()
    parents = forest.parents
    inherited = forest.downwards(forest.marks, np.bitwise_or)
    rows = [
        *subtree.values(),
        *siblings.values(),
        *_ancestor_features(forest, subtree).values(),
    ]
    rows += [
        *_story_features(forest, subtree).values(),
        *_naming_features(forest, chars).values(),
    ]
    rows += [
        subtree[key][ancestors]
        for key in context_keys
        for ancestors in (parents, parents[parents])
    ]
    rows += [inherited & flag > 0 for flag in FLAGS.values()]
    return np.array(rows, np.float32)
