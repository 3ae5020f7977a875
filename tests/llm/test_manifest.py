from __future__ import annotations

import hashlib
import random

import pytest

from shoplane.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree string, size string, proof string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc: int | None, text: str | None) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, text)))


def climb(nodes: list[str], place: int) -> tuple[str, list[list[str]]]:
    """Root of a tree built node by node, and the neighbours on the way from one leaf to it."""
    beside = []
    while len(nodes) > 1:
        runs = [nodes[n : n + 8] for n in range(0, len(nodes), 8)]
        own = runs[place // 8]
        beside.append(own[: place % 8] + own[place % 8 + 1 :])
        nodes, place = [digest("".join(r)) for r in runs], place // 8
    return nodes[0], beside


def build(spark, found, altered=False):
    """A manifest of made-up rows, with more columns whose names the manifest uses itself."""
    rows = spark.createDataFrame([(d, g, t, None, None, None) for d, g, t in found], SCHEMA).repartition(3)
    changed = manifest.row_hash(rows.doc_id, rows.text.substr(2, 99999))
    return manifest.Manifest(rows, manifest.row_hash(rows.doc_id, rows.text), changed if altered else None)


def check(found, rows):
    groups = sorted({g for _, g, _ in found}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [
        [h for _, h in sorted(((d is not None, d or 0), leaf(d, t)) for d, own, t in found if own == g)] for g in groups
    ]
    subroots = [climb(tree, 0)[0] for tree in trees]
    assert sorted(r.leaf for r in rows) == sorted(leaf(d, t) for d, _, t in found)
    for row in rows:
        group = groups.index(row.group)
        assert trees[group][row.at] == row.leaf
        subroot, beside = climb(trees[group], row.at)
        root, further = climb(subroots, group)
        assert (row.subroot, row.root) == (subroot, root)
        assert row.proof == "".join(h for level in beside + further for h in level)
        assert row.verified == (row.found == row.leaf) == (row.folded_root == root)


@pytest.mark.parametrize("depth", [1, 4])
def test_proofs_equal_those_of_trees_built_node_by_node(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "DEPTH", depth)
    monkeypatch.setattr(manifest, "BLOCK", 8**depth)
    rng = random.Random(3)
    languages = ["en", "de", None, "", "ß", *[f"l{n}" for n in range(9)]]
    found = [(i, rng.choice(languages[: 1 + i % 14]), rng.choice(["Text", "", None, "é\n" * 3])) for i in range(700)]
    found += [(5, "en", "again"), (5, "en", "again"), (None, "en", "x"), (10_000, "alone", "y")]
    whole = build(spark, found, altered=True)
    rows = manifest.prove(whole).collect()
    check(found, rows)
    assert {r.verified for r in rows} == {True, False}
    some = manifest.prove(whole, whole.leaves.filter("key % 97 = 1")).collect()
    proofs = {r.key: r.proof for r in rows}
    assert len(some) == 8 and all(r.proof == proofs[r.key] for r in some)


def test_one_row_and_no_row(spark):
    whole = build(spark, [(1, None, "x")])
    [row] = manifest.prove(whole).collect()
    assert row.root == row.subroot == row.leaf and row.proof == "" and row.verified
    assert manifest.prove(build(spark, [])).count() == 0


def test_only_hashes_that_do_not_follow_are_fetched():
    assert manifest.missing(range(64), 64) == []
    assert manifest.missing(range(8), 64) == [(1, n) for n in range(1, 8)]
    assert manifest.missing([3], 10) == [(0, 0), (0, 1), (0, 2), (0, 4), (0, 5), (0, 6), (0, 7), (1, 1)]
