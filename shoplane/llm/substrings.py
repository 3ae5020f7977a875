"""Removal of passages that an earlier place in the corpus already has, on a compacted De Bruijn graph.

A passage counts from ``window`` words on: every window whose words also start
earlier (in a smaller document, or before it in the same one) goes.

1. In each window the word k-mer with the smallest hash is its anchor.  Equal
   windows have equal anchors, so windows whose anchor occurs only once in the
   corpus are unique; a bitmap of fixed size tells them apart.
2. Consecutive windows with one anchor form an edge of a De Bruijn graph,
   labelled by its words.  Edges whose places coincide, shifted by their length,
   lie on a path that never branches, and joins compact such paths.
3. Wherever a path starts again after its first place, the whole span repeats.
4. Windows can also repeat while their edge does not, where two texts begin or
   cease to agree.  The first place of each edge is enough to find them, as every
   other place is already covered, so only edges that share an anchor with
   different edges, or that repeat words of their own, are split into windows
   and these are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shoplane.llm.bitmaps import bitmap, holds, mixed, split_by_partner
from shoplane.llm.text import word_hashes
from shoplane.session import checkpoint, new_run_dir

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
PLACE = 1 << 32  # places of a document's words are below this


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2^64."""
    factors = np.full(max(count, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def spread(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` successive values."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = best(values[: len(values) - step], values[step:]) if len(values) > step else values[:0]
        covered += step
    return values


class Edges:
    """The edges of a few documents, given as word hashes.

    ``anchor_places`` has the anchor at each place that is one.  ``document`` and ``start`` say where an edge's first window starts,
    ``size`` how many windows it has; ``windows`` holds every window's hash.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> None:
        total = len(hashes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(MULTIPLIER, total))])
        shifts = powers(INVERSE, total + 1)

        def span(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            return mixed((sums[last] - sums[first]) * shifts[first])

        documents = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.flatnonzero(np.arange(total) + window <= bounds[1:][documents]) if total else np.empty(0, np.int64)
        grams = span(np.arange(max(total - anchor + 1, 0)), np.arange(anchor, max(total + 1, anchor)))
        wanted = window - anchor + 1
        anchors = spread(np.minimum, grams, wanted)[at]
        new = np.ones(len(at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (documents[at[1:]] != documents[at[:-1]])
        first = np.flatnonzero(new)
        self.size = np.diff(np.append(first, len(at)))
        self.anchor = anchors[first]
        self.document = documents[at[first]]
        self.start = at[first] - bounds[self.document]
        self.content = span(at[first], at[first] + self.size + window - 1)
        self.first = first
        self.windows = span(at, at + window)
        # A k-mer is an anchor where the largest anchor of the windows around it is the k-mer itself.
        peaks = np.zeros(max(total, 1) + wanted - 1, np.uint64)
        peaks[at + wanted - 1] = anchors
        self.anchor_places = grams[spread(np.maximum, peaks, wanted)[: len(grams)] == grams]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def repeated_anchors(rows: DataFrame, window: int, anchor: int, slots: int) -> np.ndarray:
    """Bitmap with the slots of all anchors that occur more than once; other anchors may share a slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, bounds in word_hashes(batch.column(0)):
                yield pa.RecordBatch.from_arrays([_signed(Edges(hashes, bounds, window, anchor).anchor_places)], ["anchor"])

    # Fewer bits of the anchors, which fall on the same slots, are less to shuffle.
    anchors = rows.select("text").mapInArrow(run, "anchor long").select(F.pmod("anchor", F.lit(slots << 13)).alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return bitmap(repeated.select("anchor"), slots)


def candidate_edges(rows: DataFrame, window: int, anchor: int, slots: int) -> DataFrame:
    """Edges whose anchor may occur elsewhere: ``doc``, ``at``, ``size``, ``anchor``, ``content``, ``windows``."""
    repeated = rows.sparkSession.sparkContext.broadcast(repeated_anchors(rows, window, anchor, slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in word_hashes(batch.column(2)):
                edges = Edges(hashes, bounds, window, anchor)
                kept = np.flatnonzero(holds(repeated.value, edges.anchor))
                sizes = edges.size[kept]
                ends = np.cumsum(sizes)
                inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
                windows = edges.windows[np.repeat(edges.first[kept], sizes) + inner]
                document = edges.document[kept] + first
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(document)),
                        pa.array(np.asarray(batch.column(1))[document] + edges.start[kept]),
                        pa.array(sizes.astype(np.int32)),
                        _signed(edges.anchor[kept]),
                        _signed(edges.content[kept]),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), _signed(windows)),
                    ],
                    ["doc", "at", "size", "anchor", "content", "windows"],
                )

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc {kind}, at long, size int, anchor long, content long, windows array<long>")


def mark(text: Column) -> Column:
    """Tells texts that share a key apart: added to the places of a text's words."""
    return F.pmod(F.xxhash64(text), F.lit((1 << 30) - 1)) * PLACE


def digest(hashes: Column, name: str) -> list[Column]:
    """Sums of both halves of the hashes: equal for equal places, also where rows repeat, which would cancel out in an xor."""
    high, low = F.shiftright(hashes, 32), hashes.bitwiseAND(F.lit((1 << 32) - 1))
    return [F.sum(high).alias(f"{name}_high"), F.sum(low).alias(f"{name}_low")]


def repeated_spans(
    documents: DataFrame, window: int = 20, anchor: int = 6, slots: int = 1 << 27, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``doc``, ``at`` and ``size``: runs of windows that also start earlier; ``at`` holds the text's mark and the word's place."""
    rows = documents.select(F.col(key).alias("doc"), mark(F.col(text)).alias("mark"), F.col(text).alias("text"))
    spark = documents.sparkSession
    folder = new_run_dir(spark, "passages")
    candidate_edges(rows, window, anchor, slots).write.parquet(folder)
    edges = spark.read.parquet(folder)
    place = F.struct("doc", "at")
    following = F.struct("doc", (F.col("at") + F.col("size")).alias("at"))
    folded = F.size("windows") > F.size(F.array_distinct("windows"))
    contents = checkpoint(
        edges.select("anchor", "content", "doc", "at", "size", folded.alias("folded"))
        .groupBy("anchor", "content")
        .agg(
            F.min(F.struct("doc", "at", "size")).alias("first"),
            F.count(F.lit(1)).alias("n"),
            F.max("folded").alias("folded"),
            *digest(F.xxhash64(place), "places"),
            *digest(F.xxhash64(following), "next_places"),
        )
        .withColumns({name: F.struct(f"{name}_high", f"{name}_low") for name in ("places", "next_places")})
    )
    repeated = contents.filter("n > 1")

    # Compact paths: an edge continues a path if another one always stands right before it.
    before = repeated.select(F.col("next_places").alias("places"), "n", F.lit(True).alias("continued")).distinct()
    ordered = repeated.join(before, ["places", "n"], "left").select("content", "first.*", F.isnull("continued").alias("starts"))
    path = F.sum(F.col("starts").cast("long")).over(Window.partitionBy("doc").orderBy("at"))
    paths = (
        ordered.withColumn("path", path)
        .groupBy("doc", "path")
        .agg(F.min(F.struct("at", "content")).alias("head"), F.sum("size").alias("length"))
        .select(F.col("head.content").alias("content"), F.col("doc").alias("first_doc"), F.col("head.at").alias("first_at"), "length")
    )
    first = F.col("doc").eqNullSafe(F.col("first_doc")) & (F.col("at") == F.col("first_at"))
    again = edges.select("doc", "at", "content").join(paths, "content").filter(~first).select("doc", "at", F.col("length").alias("size"))

    # Where texts begin or cease to agree, or an edge repeats itself, compare single windows of the edges' first places.
    mixed_anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("folded").alias("folded"))
    mixed_anchors = mixed_anchors.filter("n > 1 or folded").select("anchor")
    places = contents.join(mixed_anchors, "anchor", "left_semi").select("first.doc", "first.at")
    same = edges["doc"].eqNullSafe(places["doc"]) & (edges["at"] == places["at"])
    single = edges.join(places, same, "left_semi").select("doc", "at", F.posexplode("windows").alias("i", "hash"))
    single = single.select("doc", (F.col("at") + F.col("i")).alias("at"), "hash")
    earliest = single.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = single.join(earliest, "hash").filter(~place.eqNullSafe(F.col("first"))).select("doc", "at", F.lit(1).cast("long").alias("size"))
    return again.unionByName(later)


def remove_repeats(
    documents: DataFrame, window: int = 20, anchor: int = 6, slots: int = 1 << 27, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Each row as the struct ``row``, with ``kept_text``, ``kept_words`` (joined by single spaces), ``n_words`` and ``n_removed``.

    ``kept_text`` is the text without the removed words and the white space after each; the rest stays as it is.

    Null and empty texts have no words.  Rows that repeat a key and text count
    as one document; different texts under one key as several, ordered by a
    hash.  A null key comes before all others.  The input's own columns stay
    inside ``row``.  ``slots`` is the size of the anchor bitmap in bits: more
    keep more unique windows out of the shuffles, and no result depends on it.
    """
    spans = repeated_spans(documents, window, anchor, slots, text, key)
    per_text = checkpoint(
        spans.groupBy("doc", F.floor(F.col("at") / PLACE).alias("mark")).agg(
            F.collect_list(F.struct(F.pmod("at", F.lit(PLACE)).alias("at"), "size")).alias("spans")
        )
    )
    rows = documents.select(F.struct("*").alias("row"))
    own_mark = F.floor(mark(F.col(f"row.{text}")) / PLACE)
    met, whole = split_by_partner(rows, F.xxhash64(f"row.{key}", own_mark), per_text.select(F.xxhash64("doc", "mark")))
    # Only texts that may have spans are shuffled to meet them.
    own = F.col(f"row.{key}").eqNullSafe(F.col("doc")) & (own_mark == F.col("mark"))
    met = met.join(per_text, own, "left").select("row", "spans")
    whole = whole.select("row", F.lit(None).cast(per_text.schema["spans"].dataType).alias("spans"))
    cut = _cut(window)(F.col(f"row.{text}"), "spans.at", "spans.size")
    return met.unionByName(whole).select("row", cut.alias("_cut")).select("row", "_cut.*")


# A text's leading white space, which may be none, then each word with the white space after it.
WORD_AND_SPACE = re.compile(r"\A[\x20\x09-\x0D]*|[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _cut(window: int):
    """A function from a text and its spans to the words outside them."""

    @arrow_udf("kept_text string, kept_words string, n_words long, n_removed long")
    def cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        whole, kept, totals, removed = [], [], [], []
        for text, at, size in zip(texts, starts, sizes):
            found = (text.as_py() or "").encode().split()
            totals.append(len(found))
            if at.is_valid:
                change = np.zeros(len(found) + 1, np.int64)
                first = np.asarray(at.values)
                np.add.at(change, first, 1)
                np.add.at(change, first + np.asarray(size.values) + window - 1, -1)
                left = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
                found = [found[i] for i in left]
                before, *parts = WORD_AND_SPACE.findall(text.as_py())
                whole.append(before + "".join([parts[i] for i in left]))
            else:
                whole.append(text.as_py())
            removed.append(totals[-1] - len(found))
            kept.append(b" ".join(found).decode())
        return pa.StructArray.from_arrays(
            [pa.array(whole, pa.string()), pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            ["kept_text", "kept_words", "n_words", "n_removed"],
        )

    return cut
