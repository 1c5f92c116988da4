"""Merkle manifest for a corpus: a single root hash covering every row, with a short inclusion proof for each.

Each group of rows has a binary tree over its leaves, and a top tree combines the groups' subroots. The trees are stored
in *tiers* of aligned *blocks*. A block holds up to 1,024 adjacent nodes and the ten levels above them, and its root is
a node in the next tier. This lets many tasks build a group of any size, and a trillion leaves need only four tiers.

The tree is a persistent data structure. Replacing a leaf never modifies a stored node. It creates a *version* by path
copying: the leaf's ancestors are copied, first in its block and then in one block per tier, and the rest is shared.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shelfscan.llm.expressions import indexes, let
from shelfscan.llm.tables import low_disk_usage
from shelfscan.operators.joins import skew_join
from shelfscan.operators.ranking import with_ordinal
from shelfscan.sources.scratch import materialize

# Number of tree levels per block.
BLOCK_HEIGHT = 10

# Id of the top tree, which sits above the group trees. Those are numbered from 0.
_TOP_TREE = -1

# Leaf sort order. The serial number lets a heavily duplicated row be spread across several tasks.
_SORT_COLUMNS = ("name", "doc_id", "leaf", "serial")

_NODES_SCHEMA = "array<struct<digest: string, left: string, right: string>>"
_PROOF_SCHEMA = "array<struct<sibling: string, on_left: boolean>>"


class CorruptManifestError(ValueError):
    """Raised when a stored manifest is not the complete tree for its root, so an audit could miss rows."""


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the concatenated columns, each encoded as `<byte length>:<text>`, or `-` if null."""
    texts = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def _hash_children(left: Column, right: Column) -> Column:
    """Hash the children's hex digests into the parent digest. A level's last node may have only a left child."""
    return sha2(concat_ws("", left, right), 256)


def _apply_proof_step(child: Column, step: Column) -> Column:
    """Compute the parent node from a child digest and one proof step."""
    left = when(step["on_left"], step["sibling"]).otherwise(child)
    right = when(step["on_left"], child).otherwise(step["sibling"])
    return struct(
        _hash_children(left, right).alias("digest"),
        left.alias("left"),
        right.alias("right"),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. No manifest is needed, so anyone with the root can verify a leaf."""
    return aggregate(
        proof, leaf, lambda child, step: _apply_proof_step(child, step)["digest"]
    )


def _build_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """Group one level's nodes (`tree`, level `width`, `position`, `digest`) into blocks and compute their `levels`."""

    def hash_pairs(level: Column) -> Column:
        parent_indexes = indexes(shiftright(size(level) + 1, 1))
        return transform(
            parent_indexes,
            lambda i: _hash_children(level[2 * i], get(level, 2 * i + 1)),
        )

    def append_parent_level(levels: Column, _: Column) -> Column:
        return array_append(levels, let(element_at(levels, -1), hash_pairs))

    bottom_level = sort_array(collect_list(struct("position", "digest")))[
        "digest"
    ].alias("bottom")
    blocks = nodes.groupBy(
        "tree", "width", shiftright("position", height).alias("block")
    ).agg(bottom_level)
    levels_to_root = when(col("width") > 1, length(F.bin(col("width") - 1))).otherwise(
        0
    )
    levels = aggregate(
        indexes(least(levels_to_root, lit(height))),
        array("bottom"),
        append_parent_level,
    )
    return blocks.select("tree", "width", "block", levels.alias("levels"))


def _count_tiers(width: int, height: int) -> int:
    return max(-(-max(width - 1, 0).bit_length() // height), 1)


@dataclass(frozen=True)
class Versions:
    """The `root` and unshared `nodes` of each tree `version`, identified by the `index` of its replaced leaf."""

    roots: DataFrame
    nodes: DataFrame


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. `root` is None for an empty corpus."""

    spark: SparkSession
    folder: str
    root: str | None
    fields: Sequence[str]
    n_tiers: int
    block_height: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, trusted_root: str | None = None
    ) -> Manifest:
        """Load a manifest that `write_manifest` has finished writing to `folder`.

        Anyone who can modify the corpus may also be able to rewrite the manifest. Only a separately stored
        `trusted_root` can detect that.
        """
        manifest = cls(
            spark,
            folder,
            **spark.read.parquet(posixpath.join(folder, "head")).first().asDict(),
        )
        if trusted_root not in (None, manifest.root):
            raise CorruptManifestError(
                f"{folder} has the root {manifest.root}, not {trusted_root}"
            )
        return manifest

    def leaves(self) -> DataFrame:
        """Return each corpus row's `doc_id`, `leaf`, global `index`, `tree` and `position` within that tree."""
        return self.spark.read.parquet(posixpath.join(self.folder, "leaves"))

    def _tier(self, tier_index: int) -> DataFrame:
        return self.spark.read.parquet(
            posixpath.join(self.folder, f"tier_{tier_index}")
        )

    def nodes(self) -> DataFrame:
        """Return each internal node's `digest` and the digests of its `left` and optional `right` child."""

        def build_level_nodes(children: Column, level: Column) -> Column:
            def build_node(digest: Column, index: Column) -> Column:
                return struct(digest, children[2 * index], get(children, 2 * index + 1))

            return transform(level, build_node).cast(_NODES_SCHEMA)

        blocks = reduce(
            DataFrame.union,
            (self._tier(i).select("levels") for i in range(self.n_tiers)),
        )
        levels = zip_with(
            "levels", expr("slice(levels, 2, size(levels))"), build_level_nodes
        )
        return blocks.select(inline(flatten(array_compact(levels))))

    def require_whole(self) -> None:
        """Raise `CorruptManifestError` unless every block's bottom-level slots each map to exactly one leaf or block.

        Proofs only show that the stored leaves are in the tree. Without this check, an audit could pass while
        omitting leaves that were deleted along with their rows, or whose ancestor block is missing.
        """
        levels = col("levels")
        sizes_ok = forall(
            indexes(size(levels) - 1),
            lambda n: size(levels[n + 1]) == ceil(size(levels[n]) / 2),
        )
        slots = transform(
            indexes(size(levels[0])),
            lambda n: shiftleft("block", self.block_height) + n,
        )

        # Count +1 for each slot and -1 for the leaf or block that fills it. The root's slot is in an extra top tier.
        root = self.spark.range(int(self.root is not None)).select(
            lit(self.n_tiers), lit(_TOP_TREE), "id", lit(1)
        )
        counts = [root, self.leaves().select(lit(0), "tree", "position", lit(-1))]
        for tier_index, tier in enumerate(map(self._tier, range(self.n_tiers))):
            counts.append(
                tier.filter(sizes_ok).select(
                    lit(tier_index), "tree", explode(slots), lit(1)
                )
            )
            counts.append(
                tier.select(
                    lit(tier_index + 1), "parent_tree", "parent_position", lit(-1)
                )
            )
        keys = ("tier", "tree", "position")
        sums = (
            reduce(DataFrame.union, counts)
            .toDF(*keys, "count")
            .groupBy(*keys)
            .agg(F.sum("count").alias("open"))
        )
        n_invalid, first = (
            sums.filter("open != 0").select(count("*"), F.min(struct(*keys))).first()
        )
        if n_invalid:
            raise CorruptManifestError(
                f"{self.folder} lacks or repeats {n_invalid} of its nodes, from {first.asDict()} on"
            )

    def _bundled(self, df: DataFrame) -> DataFrame:
        """Add a `bundle` key that batches rows by block for `_climb`. Rows must be at distinct nodes of one tier."""
        return df.withColumn(
            "bundle", xxhash64("tree", shiftright("position", self.block_height))
        )

    def _climb(
        self, df: DataFrame, blocks: DataFrame, *block_columns: str
    ) -> DataFrame:
        """Advance each row's `tree` and `position` to its block's root, adding the proof `steps` for that path.

        `block_columns` are selected from the block. Near the root all rows fall in one block, so they stay batched
        by `bundle`. This bounds the size of each collected list and avoids copying the block to every row.
        """
        block = shiftright("position", self.block_height).alias("block")
        bundles = df.groupBy("tree", block, "bundle").agg(
            collect_list(struct(*df.columns)).alias("rows")
        )

        def advance_to_block_root(row: Column) -> Column:
            def build_step(level: Column) -> Column:
                index = call_function(
                    "shiftright",
                    (row["position"] % 2**self.block_height).cast("int"),
                    level,
                )
                sibling = get(col("levels")[level], index.bitwiseXOR(1))
                return struct(
                    sibling.alias("sibling"), (index % 2 == 1).alias("on_left")
                )

            parent_row = row.withField("tree", col("parent_tree")).withField(
                "position", col("parent_position")
            )
            return parent_row.withField(
                "steps", transform(indexes(size("levels") - 1), build_step)
            )

        joined = skew_join(bundles, blocks, ["tree", "block"], "inner")
        return joined.select(
            *block_columns, inline(transform("rows", advance_to_block_root))
        )

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add the group's `subroot` and an inclusion `proof` to distinct rows of `leaves()`.

        A proof has one step per level up to the root: the `sibling` (null if absent) and whether it is `on_left`.
        Steps above the first tier are computed once per block, and complete proofs are never shuffled.
        """
        leaf_blocks = self._tier(0)
        paths = leaf_blocks.selectExpr(
            *(
                "struct(tree, block) AS origin",
                "parent_tree AS tree",
                "parent_position AS position",
            ),
            *(
                "subroot AS passed_subroot",
                f"CAST(array() AS {_PROOF_SCHEMA}) AS above",
            ),
        )
        paths = self._bundled(paths)
        for tier_index in range(1, self.n_tiers):
            updates = {
                "above": concat("above", "steps"),
                "passed_subroot": coalesce("passed_subroot", "subroot"),
            }
            paths = (
                self._climb(paths, self._tier(tier_index), "subroot")
                .withColumns(updates)
                .drop("steps", "subroot")
            )
        leaf_blocks = leaf_blocks.join(
            paths.select("origin.*", "above", "passed_subroot"), ["tree", "block"]
        )
        bundled_leaves = self._bundled(
            leaves.select("tree", "position", struct("*").alias("row"))
        )
        proofs = self._climb(bundled_leaves, leaf_blocks, "above", "passed_subroot")
        return proofs.selectExpr(
            "row.*", "passed_subroot AS subroot", "concat(steps, above) AS proof"
        )

    def versions(self, edits: DataFrame) -> Versions:
        """Build one tree version per edit (a distinct row of `leaves()`), replacing only that leaf with `new_leaf`."""

        def append_parent(path: Column, step: Column) -> Column:
            return array_append(
                path,
                let(
                    get_last_digest(path), lambda child: _apply_proof_step(child, step)
                ),
            )

        def get_last_digest(path: Column) -> Column:
            return coalesce(try_element_at(path, lit(-1))["digest"], col("digest"))

        frontier = self._bundled(
            edits.selectExpr(
                "index AS version", "tree", "position", "new_leaf AS digest"
            )
        )
        new_nodes = []
        with low_disk_usage(self.spark):
            for tier_index in range(self.n_tiers):
                copies = aggregate("steps", array().cast(_NODES_SCHEMA), append_parent)
                tier = (
                    self._climb(frontier, self._tier(tier_index))
                    .withColumn("copies", copies)
                    .drop("steps")
                )
                tier = materialize(
                    tier.withColumn("digest", get_last_digest(col("copies"))),
                    "versions",
                )
                frontier = tier.drop("copies")
                new_nodes.append(tier.select("version", inline("copies")))
        return Versions(
            frontier.selectExpr("version", "digest AS root"),
            reduce(DataFrame.union, new_nodes),
        )

    def _changes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each `leaf` with rows missing from `docs` (with any `new_leaf`), and new leaves that replace none."""
        current = docs.select(
            "doc_id", leaf_digest(self.fields).alias("leaf"), lit(1).alias("rows")
        )
        combined = current.union(self.leaves().select("doc_id", "leaf", lit(-1)))
        changes = (
            combined.groupBy("leaf", "doc_id")
            .agg(F.sum("rows").alias("surplus"))
            .filter("surplus != 0")
        )
        # Wrap the id in a struct to make the join key null-safe.
        changes = materialize(changes, "changes").withColumn("id", struct("doc_id"))
        inserted = changes.filter("surplus > 0")
        deleted = changes.filter("surplus < 0")
        replaced = skew_join(
            deleted, inserted.groupBy("id").agg(F.min("leaf").alias("new_leaf")), "id"
        )
        replaced = materialize(replaced.select("leaf", "new_leaf"), "replaced")
        added = inserted.join(
            replaced.selectExpr("new_leaf AS leaf").distinct(), "leaf", "left_anti"
        )
        return replaced, materialize(
            added.selectExpr("doc_id", "leaf AS new_leaf"), "added"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify the current corpus against the manifest.

        Returns one row per leaf, with the recorded `doc_id`, `leaf`, `subroot`, `root` and `proof`, and a `status`:

        - `intact`: the row still exists, and the `folded_root` recomputed from its proof matches the root.
        - `unproved`: the row still exists but the roots differ, so the manifest's own leaf or nodes were altered.
        - `tampered`: the id now has a different row. `folded_root` is the root of the version with that `new_leaf`
          (the smallest, if there are several).
        - `removed`: the row is gone, and `folded_root` is null.

        A new row that replaces no leaf is listed once, as `added`. `verified` is true if `folded_root` equals the root.
        Duplicate rows are indistinguishable, so if any of them is missing, all of their leaves fail verification.
        Raises `CorruptManifestError` if the manifest is missing leaves or blocks.
        """
        with low_disk_usage(self.spark):
            self.require_whole()
            replaced, added = self._changes(docs)
            status = expr("if(new_leaf IS NULL, 'removed', 'tampered')")
            leaves = skew_join(
                self.leaves(), replaced.withColumn("status", status), "leaf"
            )
            leaves = materialize(leaves.fillna("intact", ["status"]), "leaves")
        roots = self.versions(leaves.filter("status = 'tampered'")).roots.toDF(
            "index", "version_root"
        )
        report = self.with_proofs(leaves.join(roots, "index", "left"))
        recomputed_root = when(
            col("status") == "intact",
            compute_root_from_proof(col("leaf"), col("proof")),
        )
        report = report.withColumn(
            "folded_root", recomputed_root.otherwise(col("version_root"))
        )
        report = report.unionByName(
            added.withColumn("status", lit("added")), allowMissingColumns=True
        )
        return report.withColumn("root", lit(self.root).cast("string")).selectExpr(
            *("doc_id", "leaf", "subroot", "root", "proof"),
            "if(status = 'intact' AND NOT folded_root <=> root, 'unproved', status) AS status",
            *("new_leaf", "folded_root", "(folded_root = root) IS TRUE AS verified"),
        )


def _build_indexed_leaves(
    docs: DataFrame, fields: Sequence[str], group: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of `Manifest.leaves` with their tree's `width`, and a DataFrame with one row per tree."""
    # The prefix preserves the order of the groups and lets the null group sort before all others.
    name = coalesce(concat(lit("+"), col(group).cast("string")), lit(""))
    serial = monotonically_increasing_id()
    hashed = materialize(
        docs.select(name, "doc_id", leaf_digest(fields), serial).toDF(*_SORT_COLUMNS),
        "leaves",
    )
    leaves = with_ordinal(hashed, "index", _SORT_COLUMNS)
    trees = materialize(
        leaves.groupBy("name").agg(
            F.min("index").alias("first"), count("*").alias("width")
        ),
        "trees",
    )
    trees = with_ordinal(trees, "number", ["first"])
    position_exprs = (
        "index - 1 AS index",
        "number - 1 AS tree",
        "index - first AS position",
        "width",
    )
    return (
        skew_join(leaves, trees, "name", "inner").selectExpr(
            "doc_id", "leaf", *position_exprs
        ),
        trees,
    )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str],
    group: str,
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Write a manifest of every row's `fields` to a new folder, with one tree per value of the `group` column.

    Leaves are sorted by `doc_id` and then digest, and groups by byte order, both ascending with nulls first. At each
    level, adjacent pairs are hashed into a parent, as is an unpaired last node, until one node remains. A group's
    only leaf is therefore its subroot, and a corpus's only subroot is its root.

    Null hashes differently from every value, including the empty string. Text of any length is hashed in full by the
    task that reads it. Each duplicate row gets its own leaf. An empty table has no leaves and no root. Other columns
    are ignored.
    """
    if not 1 <= block_height <= 14:
        raise ValueError(
            f"a block, which one row holds, has 1 to 14 levels, got {block_height}"
        )
    spark = docs.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := posixpath.join(folder, name))
        return spark.read.schema(df.schema).parquet(path)

    with low_disk_usage(spark):
        leaves, trees = _build_indexed_leaves(docs, fields, group)
        n_trees, max_width = trees.select(count("*"), F.max("width")).first()
        n_group_tiers = _count_tiers(max_width or 0, block_height)
        n_tiers = n_group_tiers + _count_tiers(n_trees, block_height)
        nodes = write_and_reload(leaves, "leaves").selectExpr(
            "tree", "width", "position", "leaf AS digest"
        )
        for tier_index in range(n_tiers):
            blocks = _build_blocks(nodes, block_height).withColumn(
                "digest", element_at("levels", -1)[0]
            )
            parent = (
                "tree",
                "block",
                f"shiftright(width - 1, {block_height:d}) + 1",
                "string(NULL)",
            )
            if tier_index + 1 == n_group_tiers:
                parent = (f"{_TOP_TREE}L", "tree", f"{n_trees}L", "digest")
            parent_cols = dict(
                zip(
                    ("parent_tree", "parent_position", "parent_width", "subroot"),
                    map(expr, parent),
                )
            )
            tier = write_and_reload(
                blocks.withColumns(parent_cols), f"tier_{tier_index}"
            )
            nodes = tier.select(
                "parent_tree", "parent_width", "parent_position", "digest"
            ).toDF(*nodes.columns)
        settings = {
            "fields": list(fields),
            "n_tiers": n_tiers,
            "block_height": block_height,
        }
        head = nodes.select(
            F.first("digest").alias("root"),
            *(lit(v).alias(name) for name, v in settings.items()),
        )
        return Manifest(
            spark, folder, **write_and_reload(head, "head").first().asDict()
        )
