"""Near-copies by SimHash fingerprints, found with covering locality-sensitive hashing.

A document's fingerprint has a bit set where over half of its shingle hashes
have it set.  Two fingerprints are linked if they differ in at most ``radius``
bits, and linked documents form groups.

To find links, ``2^(radius+1) - 1`` tables each keep about half of the bits.
Bit ``i`` gets a vector over {0, 1}^(radius+1); table ``v`` keeps the bits whose
vector has an odd product with ``v``.  Any ``radius`` vectors leave some
``v`` that is orthogonal to all of them, so every pair within the radius agrees
on all bits that some table keeps, and no link is missed.

Equal fingerprints are merged first.  Inside a bucket only a spanning set of
links is made, never all pairs.  A bucket with more than ``crowd`` fingerprints
is not gathered: two fingerprints are within the radius exactly if some value
is within half of it from both, so its members meet at those halfway values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.operators.graph import connected_components
from shoplane.session import checkpoint

BITS = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's lower-cased (A-Z) words; 0 without words, the whole sequence if it is short."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(parts))
    spans = zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, a hash of the text as ``mark``, and the fingerprint (as a signed long) as ``print`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))], ["key", "mark", "print"])

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, mark long, print long").withColumnRenamed("key", key)


def masks(radius: int) -> list[int]:
    """The bits that each table keeps."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [
        sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))
    ]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def spanning_links(prints: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links within the radius that connect whatever all such links connect: fewer than there are fingerprints."""
    left, sources, targets = np.unique(prints), [], []
    while left.size:
        open_ends, left = [left[0]], left[1:]
        while open_ends and left.size:
            at = open_ends.pop()
            close = np.bitwise_count(left ^ at) <= radius
            found = left[close]
            if found.size:
                left = left[~close]
                sources.append(np.full(found.size, at))
                targets.append(found)
                open_ends.extend(found)
    return sources, targets


def links(prints: DataFrame, radius: int = 4, crowd: int = 4096) -> DataFrame:
    """``src``, ``dst``: links within the radius that connect the same distinct ``print`` values as all links do."""
    tables = F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("print").bitwiseAND(F.lit(signed(mask))).alias("kept"))
        for t, mask in enumerate(masks(radius))
    ])
    keyed = prints.select("print", F.explode(tables).alias("_t")).select("print", "_t.table", "_t.kept")
    shared_buckets = checkpoint(keyed.groupBy("table", "kept").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    members = keyed.join(shared_buckets, ["table", "kept"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, targets = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for bucket in batch.column(0):
                a, b = spanning_links(np.asarray(bucket.values).view(np.uint64), radius)
                sources += a
                targets += b
            ends = [pa.array(np.concatenate(x).view(np.int64)) for x in (sources, targets)]
            yield pa.RecordBatch.from_arrays(ends, ["src", "dst"])

    gathered = members.filter(F.col("n") <= crowd).groupBy("table", "kept").agg(F.collect_list("print").alias("prints"))
    near = gathered.select("prints").mapInArrow(within, "src long, dst long")
    return near.unionByName(halfway_links(members.filter(F.col("n") > crowd).select("print").distinct(), radius))


def halfway_links(prints: DataFrame, radius: int) -> DataFrame:
    """The same for fingerprints too many to gather: each meets the others at the values halfway to them."""
    near, far = radius // 2, radius - radius // 2

    def flips(most: int) -> np.ndarray:
        return np.array([sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(BITS), n)], np.uint64)

    def spread(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            changes = flips(most)
            for batch in batches:
                for value in np.asarray(batch.column(0)).view(np.uint64):
                    met = pa.array((changes ^ value).view(np.int64))
                    own = pa.array(np.full(len(changes), value).view(np.int64))
                    yield pa.RecordBatch.from_arrays([own, met], ["print", "met"])

        return run

    first = prints.mapInArrow(spread(near), "print long, met long").groupBy("met").agg(F.min("print").alias("src"))
    reached = prints.mapInArrow(spread(far), "print long, met long")
    return (
        reached.join(first, "met").filter(F.col("src") != F.col("print")).select("src", F.col("print").alias("dst")).distinct()
    )


def components(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``print`` and ``label``, the smallest value that the links ``found`` lead to from it.

    Copies of a text are linked many times over.  Components are built from one link of each
    fingerprint, that to its smallest partner; other links are added only if they join what is
    still apart, until none does.
    """
    edges = checkpoint(found.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    labels, apart = nodes.select("print", F.col("print").alias("label")), edges
    while not apart.isEmpty():
        joined = connected_components(apart.groupBy("src").agg(F.min("dst").alias("dst")))
        joined = joined.select(F.col("node").alias("label"), F.col("label").alias("_joined"))
        labels = checkpoint(labels.join(joined, "label", "left").select("print", F.coalesce("_joined", "label").alias("label")))
        ends = [labels.select(F.col("print").alias(end), F.col("label").alias(f"_{end}")) for end in ("src", "dst")]
        still = edges.join(ends[0], "src").join(ends[1], "dst").filter("_src != _dst")
        apart = checkpoint(still.select(F.greatest("_src", "_dst").alias("src"), F.least("_src", "_dst").alias("dst")).distinct())
    return labels


def choose_first(found: DataFrame, first: Column, radius: int, crowd: int) -> DataFrame:
    """For each ``print`` the smallest value of ``first`` that links lead to: ``print``, ``chosen``."""
    distinct = checkpoint(found.groupBy("print").agg(F.min(first).alias("first")))
    grouped = distinct.join(components(distinct, links(distinct.select("print"), radius, crowd)), "print")
    smallest = grouped.groupBy("label").agg(F.min("first").alias("chosen"))
    return grouped.join(smallest, "label").select("print", "chosen")


def group_copies(
    documents: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id", crowd: int = 4096
) -> DataFrame:
    """Per row ``key``, ``print`` and ``component_id``, the smallest key that links lead to.

    A null or empty text has fingerprint 0 and is linked like any other.  A null
    key never names a group that has another key.  Repeated rows give repeated
    results; an empty table gives none.  Other columns are not read.
    """
    found = checkpoint(fingerprints(documents, shingle, text, key)).drop("mark")
    named = choose_first(found, F.col(key), radius, crowd).withColumnRenamed("chosen", "component_id")
    return found.join(named, "print").select(key, "print", "component_id")


def group_texts(
    documents: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id", crowd: int = 4096
) -> DataFrame:
    """For each different text its ``mark`` (xxhash64) and ``cluster``, the smallest fingerprint that links lead to."""
    found = checkpoint(fingerprints(documents, shingle, text, key).select("mark", "print").distinct())
    named = choose_first(found, F.col("print"), radius, crowd)
    return found.join(named, "print").select("mark", F.col("chosen").alias("cluster"))


def drop_copies(
    documents: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id", crowd: int = 4096
) -> DataFrame:
    """The documents with one row left of each group that ``group_copies`` finds: that with the smallest key.

    Null keys come last.  Of rows that share key and text one stays, whichever it is.
    """
    found = checkpoint(fingerprints(documents, shingle, text, key))
    first = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("_key"), F.col("mark").alias("_mark"))
    kept = choose_first(found, first, radius, crowd).select("chosen._key", "chosen._mark").distinct()
    marked = documents.select("*", F.xxhash64(text).alias("_own_mark"))
    same = (F.col("_own_mark") == F.col("_mark")) & F.col(key).eqNullSafe(F.col("_key"))
    return marked.join(kept, same, "left_semi").dropDuplicates([key, "_own_mark"]).drop("_own_mark")
