"""Packing documents into training sequences of a fixed length: best-fit with conflicts.

Documents longer than a sequence are cut into pieces.  Pieces are dealt into
shards of a bounded size by a hash; each shard is packed on its own, largest
piece first.  Its open bins are ordered by the room that is left.  A piece goes
to the tightest bin that has room and no conflict: the search starts at the
smallest sufficient room and moves on to the next bin until one is compatible.
Each bin carries two bitmaps: the duplicate clusters and the sources that it
holds.  A bin takes no second piece of a cluster, and a further piece of a
source only while the source fills no more than half of the bin with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.bpe import Tokenizer
from shoplane.session import checkpoint

PACKED = "bin_id long, position long, doc_id {key}, start long, length long, bin_filled long"


def best_fit(pieces: list[tuple[int, int, int]], capacity: int, share: float = 0.5) -> list[tuple[int, int]]:
    """For pieces given as (length, source, cluster), with lengths in falling order, each one's bin and place in it."""
    rooms: list[tuple[int, int]] = []  # (room left, bin), ordered
    clusters: list[int] = []
    sources: list[int] = []
    filled: list[dict[int, int]] = []
    held: list[int] = []
    placed = []

    def conflicts(number: int) -> bool:
        if clusters[number] & cluster_bit:
            return True
        return bool(sources[number] & source_bit) and filled[number][source] + length > share * capacity

    for length, source, cluster in pieces:
        source_bit, cluster_bit = 1 << source, 1 << cluster
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and conflicts(rooms[at][1]):
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(held)
            clusters.append(0)
            sources.append(0)
            filled.append({})
            held.append(0)
        clusters[chosen] |= cluster_bit
        sources[chosen] |= source_bit
        filled[chosen][source] = filled[chosen].get(source, 0) + length
        placed.append((chosen, held[chosen]))
        held[chosen] += 1
        if room > length:
            insort(rooms, (room - length, chosen))
    return placed


def token_lengths(documents: DataFrame, tokenizer: Tokenizer, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """What ``pack`` needs: per row the key, its number of tokens, its source, and a hash of the text (xxhash64) as its cluster."""
    rows = documents.select(
        F.col(key),
        F.size(tokenizer.encode(F.col(text))).alias("length"),
        F.col(source).alias("source"),
        F.xxhash64(text).alias("cluster"),
    )
    return checkpoint(rows)


def pack(documents: DataFrame, capacity: int = 2048, share: float = 0.5, shard_pieces: int = 8192, key: str = "doc_id") -> DataFrame:
    """Place every document of ``key``, ``length``, ``source`` and ``cluster`` in bins of ``capacity``.

    Returns a row per piece: ``bin_id``, ``position`` in the bin, the key, where
    the piece starts in its document, its ``length``, and ``bin_filled``, the
    length of all pieces in the bin.  Documents without length are in no bin.
    A null source or cluster conflicts with nothing.  Repeated rows are packed
    as often as they occur.
    """
    capacity_col = F.lit(capacity).cast("long")
    cut = documents.filter(F.col("length") > 0).select(
        F.col(key).alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.col("cluster").cast("string").alias("cluster"),
        F.col("length").cast("long").alias("total"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("length").cast("long") - 1, capacity_col)).alias("start"),
    )
    pieces = cut.withColumn("length", F.least(capacity_col, F.col("total") - F.col("start"))).drop("total")
    count = documents.agg(F.sum(F.ceil(F.greatest(F.col("length"), F.lit(0)) / capacity))).first()[0] or 0
    shards = max(1, -(-int(count) // shard_pieces))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "cluster"), F.lit(shards)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bits = []
        for name in ("source", "cluster"):
            codes, known = pd.factorize(group[name])
            missing = codes < 0
            codes[missing] = len(known) + pd.RangeIndex(missing.sum())
            bits.append(codes.tolist())
        placed = best_fit(list(zip(group["length"].tolist(), *bits)), capacity, share)
        out = group[["doc_id", "start", "length"]].assign(
            bin_id=[(int(group["shard"].iloc[0]) << 32) + b for b, _ in placed], position=[p for _, p in placed]
        )
        out["bin_filled"] = out.groupby("bin_id")["length"].transform("sum")
        return out[["bin_id", "position", "doc_id", "start", "length", "bin_filled"]]

    kind = documents.schema[key].dataType.simpleString()
    packed = dealt.groupBy("shard").applyInPandas(run, PACKED.format(key=kind))
    return packed.withColumnRenamed("doc_id", key)
