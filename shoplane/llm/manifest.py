"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

The rows of each group (such as a language), in the order of their key, are the
leaves of a tree in which every ``WIDTH`` consecutive hashes are hashed into
one until one is left.  The groups' roots are the leaves of one more tree.

Proofs are made for many rows at once.  Each partition of up to ``BLOCK``
consecutive leaves works out which hashes its rows' proofs need and it cannot
derive itself, fetches each of these once, derives the hashes above its own
leaves, and spells out the single proofs from them.

Hashes are SHA-256 in lower-case hexadecimal digits, of their inputs' digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ids import number_rows
from shoplane.session import new_run_dir

WIDTH = 8
DEPTH = 4
BLOCK = WIDTH**DEPTH
TOP = 0  # number of the tree over the groups' roots; groups count from 1
NODE = "tree long, level long, at long, hash string"


def row_hash(*columns: Column) -> Column:
    """Hash of a row: each value with its length in bytes before it, '-' for null."""
    texts = [c.cast("string") for c in columns]
    spelled = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*spelled).cast("binary"), 256)


def joint(hashes: Iterable[str]) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def above(size: int) -> int:
    return -(-size // WIDTH)


def missing(places: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Level and place of the hashes that proofs of these leaves need and that do not follow from the leaves."""
    own, level, wanted = set(places), 0, []
    while size > 1:
        runs = {p // WIDTH for p in own}
        wanted += [(level, q) for r in sorted(runs) for q in range(WIDTH * r, min(WIDTH * r + WIDTH, size)) if q not in own]
        own, size, level = runs, above(size), level + 1
    return wanted


class Branches:
    """The part of a tree that is known around some leaves, derived up to its root."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> None:
        self.runs: list[dict[int, list[str]]] = []
        own = leaves
        while size > 1:
            level = len(self.runs)
            self.runs.append({
                r: [own[q] if q in own else fetched[level, q] for q in range(WIDTH * r, min(WIDTH * r + WIDTH, size))]
                for r in {p // WIDTH for p in own}
            })
            own, size = {r: joint(hashes) for r, hashes in self.runs[-1].items()}, above(size)
        self.root = own[0]
        self.proofs: dict[tuple[int, int], str] = {}

    def proof(self, place: int, level: int = 0) -> str:
        """The other hashes of each run on the way up, in order; rows of one run share what lies above it."""
        if level == len(self.runs):
            return ""
        if (level, place) not in self.proofs:
            run, slot = self.runs[level][place // WIDTH], place % WIDTH
            self.proofs[level, place] = "".join(run[:slot] + run[slot + 1 :]) + self.proof(place // WIDTH, level + 1)
        return self.proofs[level, place]

    def folded(self, place: int, leaf: str) -> str:
        """The root that follows if the leaf at ``place`` has another hash."""
        for runs in self.runs:
            run, slot = runs[place // WIDTH], place % WIDTH
            leaf, place = joint([*run[:slot], leaf, *run[slot + 1 :]]), place // WIDTH
        return leaf


def fold(nodes: pa.Table) -> pa.Table:
    """The up to ``DEPTH`` levels above one block of consecutive hashes of a level."""
    rows = sorted(zip(nodes["at"].to_pylist(), nodes["hash"].to_pylist()))
    tree, level, size = (nodes[c][0].as_py() for c in ("tree", "level", "size"))
    first, hashes, out = rows[0][0], [h for _, h in rows], []
    for _ in range(DEPTH):
        if size == 1:
            break
        hashes = [joint(hashes[n : n + WIDTH]) for n in range(0, len(hashes), WIDTH)]
        first, size, level = first // WIDTH, above(size), level + 1
        out += [(tree, level, first + n, h, size) for n, h in enumerate(hashes)]
    return pa.table(dict(zip(("tree", "level", "at", "hash", "size"), map(pa.array, zip(*out)))))


def grow(leaves: DataFrame, folder: str) -> DataFrame:
    """Write all hashes above ``leaves`` (``tree``, ``at``, ``hash`` and the tree's ``size``); returns them with the leaves."""
    found = level = leaves.select("tree", F.lit(0).cast("long").alias("level"), "at", "hash", "size")
    most, number = leaves.agg(F.max("size")).first()[0] or 0, 0
    while most > 1:
        path = f"{folder}/levels-{number}"
        blocks = level.filter("size > 1").groupBy("tree", F.floor(F.col("at") / BLOCK))
        blocks.applyInArrow(fold, f"{NODE}, size long").write.parquet(path)
        written = leaves.sparkSession.read.schema(f"{NODE}, size long").parquet(path)
        found, number = found.unionByName(written), number + 1
        level = written.filter(F.col("level") == number * DEPTH)
        most = -(-most // BLOCK)
    return found


class Manifest:
    """The leaves of a dataset in their order, and all hashes above them, written under ``folder``."""

    def __init__(self, rows: DataFrame, leaf: Column, found: Column | None = None, key: str = "doc_id", group: str = "lang") -> None:
        """``leaf`` is a row's hash; ``found`` is its hash as found later, to be checked (by default the same).

        Rows are ordered by ``group`` and ``key``, nulls first; rows that share both stand in the order of their
        hashes.  Other columns are not read.
        """
        spark = rows.sparkSession
        folder = new_run_dir(spark, "manifest")
        rows = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("leaf"), (leaf if found is None else found).alias("found"))
        rows.write.parquet(f"{folder}/rows")
        ordered = number_rows(spark.read.schema(rows.schema).parquet(f"{folder}/rows"), ["group", "key", "leaf"], "n")
        sizes = ordered.groupBy(F.col("group").alias("of")).agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("size"))
        trees = number_rows(sizes, ["first"], "tree")
        placed = ordered.join(trees, F.col("group").eqNullSafe(F.col("of"))).withColumn("at", F.col("n") - F.col("first"))
        placed.drop("n", "first", "of").write.parquet(f"{folder}/leaves")
        self.leaves = spark.read.parquet(f"{folder}/leaves")
        groups = grow(self.leaves.withColumnRenamed("leaf", "hash"), f"{folder}/groups")
        roots = groups.filter("size = 1").select(F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), "hash")
        self.groups = trees.count()
        top = grow(roots.withColumn("size", F.lit(self.groups).cast("long")), f"{folder}/top")
        self.nodes = groups.unionByName(top).drop("size")
        self.root = (top.filter("size = 1").first() or {"hash": None})["hash"]


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Prove rows of the manifest's ``leaves`` (by default all) and check the hashes ``found`` in them.

    Adds to each row ``subroot``, ``root``, its ``proof`` (the hashes needed beside
    its own to get the root, joined from the leaf's level up and from left to right),
    ``folded_root``, which follows from the found hash and the proof, and ``verified``,
    whether that is the root.  An empty table gives no rows.
    """
    groups, root = manifest.groups, manifest.root
    rows = (manifest.leaves if wanted is None else wanted).withColumn("_block", F.floor(F.col("at") / BLOCK))

    def request(leaves: pa.Table) -> pa.Table:
        tree, size, block = (leaves[c][0].as_py() for c in ("tree", "size", "_block"))
        own = [(tree, block, tree, *node) for node in missing(leaves["at"].to_pylist(), size)]
        own += [(tree, block, TOP, *node) for node in missing([tree - 1], groups)]
        names = ["for_tree", "_block", "tree", "level", "at"]
        return pa.table({n: pa.array([x[i] for x in own], pa.int64()) for i, n in enumerate(names)})

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, size = leaves["tree"][0].as_py(), leaves["size"][0].as_py()
        known: dict[int, dict] = {tree: {}, TOP: {}}
        for other, *node, value in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "at", "hash"))):
            known[other][tuple(node)] = value
        places, hashes, given = (leaves[c].to_pylist() for c in ("at", "leaf", "found"))
        own = Branches(dict(zip(places, hashes)), size, known[tree])
        top = Branches({tree - 1: own.root}, groups, known[TOP])
        rest = top.proof(tree - 1)
        folded = [
            top.root if new == old else top.folded(tree - 1, own.folded(at, new)) for at, old, new in zip(places, hashes, given)
        ]
        n = len(places)
        more = [pa.repeat(own.root, n), pa.repeat(root, n), pa.array([own.proof(at) + rest for at in places]), pa.array(folded)]
        for name, column in zip(("subroot", "root", "proof", "folded_root"), more):
            leaves = leaves.append_column(name, column)
        return leaves.drop(["_block"])

    asked = rows.select("tree", "size", "at", "_block").groupBy("tree", "_block").applyInArrow(
        request, "for_tree long, _block long, tree long, level long, at long"
    )
    fetched = asked.join(manifest.nodes, ["tree", "level", "at"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_block").schema)
    proved = (
        rows.groupBy("tree", "_block")
        .cogroup(fetched.groupBy("for_tree", "_block"))
        .applyInArrow(expand, f"{schema}, subroot string, root string, proof string, folded_root string")
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
