"""Test the stored Merkle tree, its inclusion proofs and its versions against a pure Python reference."""

from __future__ import annotations

import hashlib
import shutil
from collections import Counter
from dataclasses import replace
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import array_compact

from shelfscan.llm.manifest import (
    CorruptManifestError,
    Manifest,
    compute_root_from_proof,
    write_manifest,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import random_text, table, with_clashing_columns

FIELDS = ("doc_id", "lang", "text")


def make_corpus(spark, rows):
    return with_clashing_columns(
        table(spark, "doc_id bigint, lang string, text string", rows)
    )


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def root_and_siblings(nodes: list[str]) -> tuple[str, list[list[str]]]:
    siblings, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for position, proof in enumerate(siblings):
            proof += nodes[position >> level ^ 1 :][:1]
        nodes, level = [
            digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], siblings


def reference_manifest(entries: list[tuple]) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each row's (id, leaf, subroot, siblings), given (id, group, leaf) entries."""
    sorted_entries = sorted(
        entries,
        key=lambda e: (
            e[1] is not None,
            (e[1] or "").encode(),
            e[0] is not None,
            e[0],
            e[2],
        ),
    )
    groups = [
        list(group) for _, group in groupby(sorted_entries, lambda entry: entry[1])
    ]
    subtrees = [root_and_siblings([leaf for *_, leaf in group]) for group in groups]
    root, subroot_proofs = root_and_siblings([subroot for subroot, _ in subtrees])
    return root, [
        (doc_id, leaf, subroot, leaf_proof + subroot_proof)
        for group, (subroot, siblings), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (doc_id, _, leaf), leaf_proof in zip(group, siblings)
    ]


def reference_manifest_from_rows(rows: list[tuple]) -> tuple[str, list[tuple]]:
    return reference_manifest([(*row[:2], leaf_hash(row)) for row in rows])


@pytest.fixture(scope="module")
def rows():
    group_sizes = {None: 3, "": 1, "en": 70, "de": 16, "fr": 17, "～": 2, "😀": 5}
    ids = iter(Random(0).sample(range(-50, 1000), sum(group_sizes.values())))
    rows = [
        (next(ids), lang, random_text(seed, 3))
        for lang, size in group_sizes.items()
        for seed in range(size)
    ]
    edge_cases = [
        (1001, "en", None),
        (1002, "en", ""),
        (None, "en", "-"),
        (1003, "fr", "a"),
        (1003, "fr", "b"),
    ]
    return (
        rows
        + edge_cases
        + [(1004, "es", "repeated")] * 40
        + [(1005, "es", random_text(1, 200_000))]
    )


@pytest.fixture(scope="module")
def manifest(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(
        make_corpus(spark, rows).repartition(3), folder, FIELDS, "lang", block_height=2
    )
    return Manifest.open(spark, folder)


def test_roots_and_proofs_match_reference_regardless_of_block_height(
    spark, rows, manifest, tmp_path
):
    root, expected = reference_manifest_from_rows(rows)
    default_manifest = write_manifest(
        make_corpus(spark, rows), str(tmp_path), FIELDS, "lang"
    )
    assert (manifest.n_tiers, default_manifest.n_tiers) == (6, 2)
    for variant in (manifest, default_manifest):
        proofs_df = variant.with_proofs(variant.leaves())
        actual = collect_sorted_tuples(
            proofs_df,
            "doc_id",
            "leaf",
            "subroot",
            array_compact("proof.sibling"),
            compute_root_from_proof("leaf", "proof"),
        )
        assert variant.root == root
        assert actual == sorted(((*row, root) for row in expected), key=repr)


def test_versions_copy_only_ancestors_and_share_unchanged_nodes(spark, rows, manifest):
    root, expected = reference_manifest_from_rows(rows)
    leaves = [leaf for _, leaf, *_ in expected]
    edited_rows = {row: (*row[:2], "edited") for row in rows[:114:3]}
    edits_df = table(
        spark,
        "leaf string, new_leaf string",
        [(leaf_hash(old), leaf_hash(new)) for old, new in edited_rows.items()],
    )

    versions = manifest.versions(manifest.leaves().join(edits_df, "leaf"))

    shared_nodes = {node.digest: node[1:] for node in manifest.nodes().collect()}
    roots = dict(versions.roots.collect())
    copied_nodes = versions.nodes.collect()

    def collect_leaf_depths(
        node: str | None, nodes: dict, depth: int = 0
    ) -> list[tuple]:
        if node not in nodes:
            return [(node, depth)] if node else []
        return [
            entry
            for child in nodes[node]
            for entry in collect_leaf_depths(child, nodes, depth + 1)
        ]

    assert [
        leaf for leaf, _ in collect_leaf_depths(root, shared_nodes)
    ] == leaves and len(roots) == len(edited_rows)
    for old, new in edited_rows.items():
        index = leaves.index(leaf_hash(old))
        version_nodes = {
            node.digest: node[2:] for node in copied_nodes if node.version == index
        }
        new_root, new_rows = reference_manifest_from_rows(
            [new if row == old else row for row in rows]
        )
        leaf_depths = collect_leaf_depths(roots[index], shared_nodes | version_nodes)
        assert roots[index] == new_root and [leaf for leaf, _ in leaf_depths] == [
            leaf for _, leaf, *_ in new_rows
        ]
        assert (
            len(version_nodes) == leaf_depths[index][1]
            and not version_nodes.keys() & shared_nodes.keys()
        )


def test_audit_detects_tampered_removed_and_added_rows(spark, rows, manifest):
    edited_rows = {
        (1001, "en", None): (1001, "en", ""),
        (None, "en", "-"): (None, "en", None),
    }
    current_rows = [edited_rows.get(row, row) for row in rows[1:]] + [
        (2000, "en", "new"),
        rows[1],
    ]

    audit = manifest.audit(make_corpus(spark, current_rows)).collect()

    assert Counter(row.status for row in audit) == {
        "intact": len(rows) - 3,
        "tampered": 2,
        "removed": 1,
        "added": 2,
    }
    assert all(
        row.verified == (row.status == "intact") and row.root == manifest.root
        for row in audit
    )
    recomputed_roots = {
        old[0]: reference_manifest_from_rows(
            [new if row == old else row for row in rows]
        )[0]
        for old, new in edited_rows.items()
    }
    null_roots = dict.fromkeys([rows[0][0], rows[1][0], 2000])
    assert {
        row.doc_id: row.folded_root for row in audit if not row.verified
    } == recomputed_roots | null_roots


def test_row_matching_forged_leaf_fails_verification(spark, tmp_path):
    rows = [(doc_id, "en", f"text {doc_id}") for doc_id in range(5)]
    forged_row = (2, "en", "forged for the test")
    manifest = write_manifest(
        make_corpus(spark, rows), str(tmp_path / "true"), FIELDS, "lang"
    )
    folder = shutil.copytree(
        manifest.folder, tmp_path / "forged", ignore=shutil.ignore_patterns("leaves")
    )
    manifest.leaves().replace(leaf_hash(rows[2]), leaf_hash(forged_row)).write.parquet(
        str(folder / "leaves")
    )
    rows[2] = forged_row

    audit = replace(manifest, folder=str(folder)).audit(make_corpus(spark, rows))

    expected = [(doc_id, "intact", manifest.root, True) for doc_id in range(5)]
    expected[2] = (2, "unproved", reference_manifest_from_rows(rows)[0], False)
    assert (
        collect_sorted_tuples(audit, "doc_id", "status", "folded_root", "verified")
        == expected
    )


# Simulated corruption: each case maps stored table names to SQL queries whose results replace those tables.
MISSING_LEAF = {"leaves": "SELECT * FROM {rows} WHERE tree != 0 OR position != 2"}
CORRUPTION_CASES = {
    "a lost leaf": MISSING_LEAF,
    "a leaf in another's place": {
        "leaves": "SELECT * EXCEPT (position), position & -2 AS position FROM {rows}"
    },
    "a lost block": {"tier_1": "SELECT * FROM {rows} WHERE block != 1"},
    "a block lost with its leaves": {
        "leaves": "SELECT * FROM {rows} WHERE position div 4 != 1",
        "tier_0": "SELECT * FROM {rows} WHERE block != 1",
    },
    "a last leaf cut from its block too": MISSING_LEAF | {"tier_0": """
            SELECT * EXCEPT (levels), if(tree = 0, transform(levels, one -> slice(one, 1, 2)), levels) AS levels
            FROM {rows}"""},
    "nothing but the root": dict.fromkeys(
        ["leaves", *(f"tier_{n}" for n in range(6))], "SELECT * FROM {rows} LIMIT 0"
    ),
}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_rejects_incomplete_manifest(spark, rows, manifest, tmp_path, damage):
    folder = shutil.copytree(
        manifest.folder,
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns(*CORRUPTION_CASES[damage]),
    )
    for table_name, query in CORRUPTION_CASES[damage].items():
        spark.sql(
            query, rows=spark.read.parquet(f"{manifest.folder}/{table_name}")
        ).write.parquet(str(folder / table_name))
    with pytest.raises(CorruptManifestError, match="lacks or repeats"):
        Manifest.open(spark, str(folder), manifest.root).audit(make_corpus(spark, rows))


def test_open_rejects_trusted_root_mismatch(spark, rows, manifest):
    with pytest.raises(CorruptManifestError, match="has the root"):
        Manifest.open(
            spark,
            manifest.folder,
            trusted_root=reference_manifest_from_rows(rows[1:])[0],
        )


def test_single_leaf_is_root(spark, tmp_path):
    old, new = (1, None, "a"), (1, None, "b")
    (row,) = (
        write_manifest(make_corpus(spark, [old]), str(tmp_path), FIELDS, "lang")
        .audit(make_corpus(spark, [new]))
        .collect()
    )
    assert (row.subroot, row.root, row.proof, row.folded_root) == (
        leaf_hash(old),
        leaf_hash(old),
        [],
        leaf_hash(new),
    )


def test_empty_corpus_has_no_root(spark, tmp_path):
    manifest = write_manifest(make_corpus(spark, []), str(tmp_path), FIELDS, "lang")
    assert (
        manifest.root is None and manifest.audit(make_corpus(spark, [])).collect() == []
    )
