"""Bitmaps of a fixed size that keep most rows without a partner out of a shuffle.

Hashes that matter set a bit each; a row whose hash finds its bit unset has no
partner for certain.  Others may share a bit by chance, so a join or a count
must follow, and no result depends on the size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.session import checkpoint

BLOCK = 8192


def bitmap(hashes: DataFrame, slots: int) -> np.ndarray:
    """``slots`` bits, set where a value of the only column (long) falls; ``slots`` is a multiple of 8192."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for own in batch.column(1):
                block = np.zeros(BLOCK, bool)
                block[np.asarray(own.values)] = True
                packed.append(np.packbits(block).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["block", "bits"])

    slot = F.pmod(F.col(hashes.columns[0]), F.lit(slots))
    blocks = hashes.groupBy(F.floor(slot / BLOCK).cast("int").alias("block")).agg(
        F.collect_set(F.pmod(slot, F.lit(BLOCK)).cast("int")).alias("own")
    )
    found = np.zeros(slots // 8, np.uint8)
    size = BLOCK // 8
    for block, own in blocks.mapInArrow(bits, "block int, bits binary").toLocalIterator():
        found[block * size : (block + 1) * size] = np.frombuffer(own, np.uint8)
    return found


def holds(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit set."""
    slot = hashes.view(np.int64) % (8 * len(found))
    return (found[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def split_by_partner(rows: DataFrame, own: Column, hashes: DataFrame, slots: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hash ``own`` may be among the ``hashes`` (a long column), and those whose hash is not.

    The bitmap is a broadcast table of at most ``slots / 64`` rows, so that no row has to pass through Python.
    """
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(slots))
    bits = hashes.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("_word"))
    bits = checkpoint(bits.agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("_bits")))
    placed = rows.withColumn("_slot", F.pmod(own, F.lit(slots))).withColumn("_word", F.floor(F.col("_slot") / 64))
    marked = placed.join(F.broadcast(bits), "_word", "left")
    found = F.coalesce(F.getbit("_bits", (F.col("_slot") % 64).cast("int")) == 1, F.lit(False))
    return marked.filter(found).select(*rows.columns), marked.filter(~found).select(*rows.columns)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
