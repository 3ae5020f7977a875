"""Which tokens of two tokenizers stand for the same bytes, and how common each such pair of tokens is.

A text is cut where a token of both tokenizers ends.  Inside such a group every
token of the one is linked to every token of the other.  For each linked pair
an inverted list says which documents hold it: the documents of a chunk are
numbered, and each pair has a bitmap over these numbers, of which only the
bytes that are not zero are kept, with their places.  Documents that hold a
pair in several groups add more bitmaps, one for each binary digit of the
number of further links.  Counting the bits of all chunks gives a pair's
documents and links in the whole corpus, and the same lists then carry the
counts back to the documents.

A frequent pair has one row for each chunk, however many documents hold it, so
no task gathers a pair's documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from shoplane.llm.bpe import PIECE, SETTLED, byte_characters
from shoplane.session import new_run_dir

CHUNK_DOCUMENTS = 4096
CHUNK_CHARACTERS = 1 << 22
# The quicker of two libraries encodes texts whose letters both know, unless they have words of this length.
LONG_WORD = re.compile(r"\S{500}|\s{500}")
# Links of larger groups are counted token by token instead of being listed.
LISTED_LINKS = 64
VOCABULARY_BITS = 20

DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "a int, b int, at binary, docs binary, more binary"


class Tokenizers:
    """A byte-level BPE vocabulary (``tokenizer.json``) as A and a SentencePiece model as B.

    Both files (a few MB) are read by the calling program and sent to the executors.
    """

    def __init__(self, spark: SparkSession, byte_level: str, pieces: str) -> None:
        with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
            self.files = spark.sparkContext.broadcast((a.read(), b.read()))


class Encoders:
    """Encodes texts with both tokenizers."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.exact = Tokenizer.from_str(definition)
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.exact.no_padding()
        byte_of = byte_characters()
        ids = {bytes(map(byte_of.get, t)): i for t, i in self.exact.get_vocab(with_added_tokens=False).items() if byte_of.keys() >= set(t)}
        merged = json.loads(definition)["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merged]
        made = [ids.get(bytes(map(byte_of.get, left + right))) for left, right in pairs]
        # Without special tokens, and with ids in the order of the merges, ids say all that the quick library needs.
        self.quick = Encoding("bytes", pat_str=PIECE, mergeable_ranks=ids, special_tokens={}) if made == sorted(made) else None
        self.settled = re.compile(SETTLED)
        self.pieces = SentencePieceProcessor(model_proto=model)
        a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            a[i] = token
        pieces = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = (a, b)
        self.sizes = [np.array(list(map(len, x))) for x in self.tokens]
        # How tokens are written in the list of groups: A before another of its group, A as the last one, and B alike.
        kinds = ((a, b","), (a, b"|"), (b, b","), (b, b";"))
        self.written = [b"%d%b" % (i, end) for tokens, end in kinds for i in range(len(tokens))]

    def first(self, text: str) -> list[int]:
        if self.quick and self.settled.fullmatch(text) and not LONG_WORD.search(text):
            return self.quick.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and B for each text; none where they do not spell the text with a space before it."""
        found = [self.first(" " + t) if t else [] for t in texts], self.pieces.encode(texts, num_threads=1)
        for n, text in enumerate(texts):
            data = (" " + text).encode() if text else b""
            if any(b"".join(map(x.__getitem__, ids[n])) != data for x, ids in zip(self.tokens, found)):
                found[0][n], found[1][n] = [], []
        return found


class Groups:
    """The tokens of many texts, one after the other, and the groups that they form."""

    def __init__(self, encoders: Encoders, texts: list[str]) -> None:
        found = encoders.encode(texts)
        self.lengths = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in found]
        self.ids = [np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip(found, self.lengths)]
        ends = [np.cumsum(size[ids]) for size, ids in zip(encoders.sizes, self.ids)]
        # Both spell the same bytes, so the last token of a text always ends a group.
        self.last = [np.isin(own, other, assume_unique=True) for own, other in (ends, ends[::-1])]
        self.group = [np.cumsum(last) - last for last in self.last]
        self.sizes = [np.bincount(group) for group in self.group]
        self.starts = [np.cumsum(size) - size for size in self.sizes]
        self.place = np.repeat(np.arange(len(texts)), self.lengths[0])[self.starts[0]]

    def counts(self, texts: int) -> np.ndarray:
        """Per text: tokens of A and B, groups and links."""
        links = np.zeros(texts, np.int64)
        np.add.at(links, self.place, self.sizes[0] * self.sizes[1])
        return np.array([*self.lengths, np.bincount(self.place, minlength=texts), links])

    def digests(self, encoders: Encoders) -> list[str]:
        """Per text a hash of its groups as ``a1,a2|b1;a3|b2``; empty without tokens."""
        (a, b), (many, other) = self.ids, map(len, encoders.tokens)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + self.starts[1][self.group[0]]] = a + many * self.last[0]
        order[np.arange(len(b)) + (self.starts[0] + self.sizes[0])[self.group[1]]] = 2 * many + b + other * self.last[1]
        written = encoders.written
        ends = np.cumsum(self.lengths[0] + self.lengths[1]).tolist()
        tokens = order.tolist()
        return [
            hashlib.sha256(b"".join(map(written.__getitem__, tokens[start:end]))[:-1]).hexdigest() if end > start else ""
            for start, end in zip([0, *ends], ends)
        ]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Different links of each text, as a number made of A token, B token and text, in order, and how often each is there."""
        a, b = self.ids
        (left, right), (start, other) = self.sizes, self.starts
        listed = left * right <= LISTED_LINKS
        token = np.flatnonzero(listed[self.group[0]])
        times = right[self.group[0][token]]
        partner = b[ragged(other[self.group[0][token]], times)]
        place = np.repeat(self.place[self.group[0][token]], times)
        found = np.sort((np.repeat(a[token], times) << VOCABULARY_BITS | partner) * CHUNK_DOCUMENTS + place)
        first = np.flatnonzero(np.diff(found, prepend=-1))
        times = np.diff(first, append=len(found))
        found = found[first]
        if listed.all():
            return found, times
        more: Counter[int] = Counter(dict(zip(found.tolist(), times.tolist())))
        for g in np.flatnonzero(~listed).tolist():
            own = Counter(b[other[g] : other[g] + right[g]].tolist())
            for one, n in Counter(a[start[g] : start[g] + left[g]].tolist()).items():
                for two, m in own.items():
                    more[(one << VOCABULARY_BITS | two) * CHUNK_DOCUMENTS + int(self.place[g])] += n * m
        found = np.fromiter(more.keys(), np.int64, len(more))
        order = np.argsort(found)
        return found[order], np.fromiter(more.values(), np.int64, len(more))[order]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of runs with the given lengths, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose values are cut from ``data`` by their numbers of bytes."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column as one array, and the number of values in each row."""
    sizes = np.fromiter(map(len, column.to_pylist()), np.int64, len(column)) if len(column) else np.zeros(0, np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), kind), sizes // np.dtype(kind).itemsize


def inverted(links: np.ndarray, times: np.ndarray) -> list[pa.Array]:
    """The bitmaps of each pair, as the columns of ``POSTING``, from the links of all texts in order."""
    if not len(links):
        return [pa.array([], t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())]
    pairs = links // CHUNK_DOCUMENTS
    new = np.diff(pairs, prepend=-1) > 0
    ids, where, further = pairs[new], (np.cumsum(new) - 1) * CHUNK_DOCUMENTS + links % CHUNK_DOCUMENTS, times - 1
    bit = np.left_shift(1, where & 7).astype(np.uint8)
    start = np.flatnonzero(np.diff(where >> 3, prepend=-1))  # of each byte of a bitmap
    docs = np.bitwise_or.reduceat(bit, start)
    slot = where[start] >> 3
    owner = slot // (CHUNK_DOCUMENTS // 8)
    sizes = np.bincount(owner, minlength=len(ids))
    begins = np.cumsum(sizes) - sizes
    most = np.zeros(len(ids), np.int64)
    np.maximum.at(most, where // CHUNK_DOCUMENTS, further)
    digits = np.frexp(most.astype(np.float64))[1]
    planes = np.zeros((digits * sizes).sum(), np.uint8)
    plane_begins = np.cumsum(digits * sizes) - digits * sizes
    within = np.arange(len(slot)) - begins[owner]
    for digit in range(int(digits.max())):
        bits = np.bitwise_or.reduceat(np.where(further >> digit & 1, bit, 0).astype(np.uint8), start)
        has = digits[owner] > digit
        planes[(plane_begins[owner] + digit * sizes[owner] + within)[has]] = bits[has]
    at = (slot % (CHUNK_DOCUMENTS // 8)).astype("<u2")
    return [
        pa.array((ids >> VOCABULARY_BITS).astype(np.int32)),
        pa.array((ids % (1 << VOCABULARY_BITS)).astype(np.int32)),
        binary(at, 2 * sizes),
        binary(docs, sizes),
        binary(planes, digits * sizes),
    ]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of up to ``CHUNK_DOCUMENTS`` rows, fewer if they are long."""
    keys, texts, size = [], [], 0
    for batch in batches:
        begin = 0
        for n, text in enumerate(batch.column(1)):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if len(texts) == CHUNK_DOCUMENTS or size >= CHUNK_CHARACTERS:
                yield pa.concat_arrays([*keys, batch.column(0)[begin : n + 1]]), texts
                keys, texts, size, begin = [], [], 0, n + 1
        keys.append(batch.column(0)[begin:])
    if texts:
        yield pa.concat_arrays(keys), texts


def index(documents: DataFrame, tokenizers: Tokenizers, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Align every document and write the result: one row per document, and the inverted lists of pairs.

    Both have the documents' ``chunk``; a document's ``place`` is its number there.
    """
    files = tokenizers.files
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(*files.value)
        first = TaskContext.get().partitionId() << 32
        for number, (keys, texts) in enumerate(chunks(batches), first):
            groups = Groups(encoders, texts)
            size = len(texts)
            rows = [np.full(size, number), np.arange(size, dtype=np.int32), keys, *groups.counts(size), groups.digests(encoders)]
            types = [pa.int64(), pa.int32(), keys.type, *[pa.int64()] * 4, pa.string()]
            lists = inverted(*groups.links())
            none = [pa.nulls(size, x.type) for x in lists]
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows, types), *none], names)
            if len(lists[0]):
                none = [pa.nulls(len(lists[0]), t) for t in types[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(lists[0]), number)), *none, *lists], names)

    schema = f"chunk long, place int, key {kind}, {DOCUMENT}, {POSTING}"
    names = ["chunk", "place", "key", *(c.split()[0] for c in f"{DOCUMENT}, {POSTING}".split(", "))]
    folder = new_run_dir(documents.sparkSession, "alignment")
    documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).write.parquet(folder)
    written = documents.sparkSession.read.schema(schema).parquet(folder)
    lists = ["a", "b", "at", "docs", "more"]
    return written.filter("place is not null").drop(*lists), written.filter("place is null").select("chunk", *lists)


def pair_counts(lists: DataFrame) -> DataFrame:
    """In how many documents each pair is linked (``documents``) and how often in all (``links``)."""
    size = F.length("docs")
    digits = F.when(F.length("more") > 0, F.sequence(F.lit(0), (F.length("more") / size).cast("int") - 1)).otherwise(F.array())
    further = F.aggregate(
        digits.cast("array<int>"),
        F.lit(0).cast("long"),
        lambda total, d: total + F.bitmap_count(F.substring("more", d * size + 1, size)) * F.pow(F.lit(2), d).cast("long"),
    )
    documents = F.bitmap_count("docs")
    return lists.groupBy("a", "b").agg(F.sum(documents).alias("documents"), F.sum(documents + further).alias("links"))


def add_up(lists: pa.Table) -> pa.Table:
    """Sums for the documents of one chunk over the links they hold: the pairs' counts, and links that are an A token's best."""
    chunk, at, docs, more, count, best = [c.combine_chunks() for c in lists.columns]
    place, sizes = flat(at, np.dtype("<u2"))
    bits, _ = flat(docs, np.dtype("u1"))
    planes, lengths = flat(more, np.dtype("u1"))
    row = np.repeat(np.arange(len(sizes)), sizes)
    # Every byte of the further bitmaps, with the place and the binary digit that it stands for.
    owner = np.repeat(np.arange(len(sizes)), lengths)
    within = ragged(np.zeros(len(sizes), np.int64), lengths)
    spot = (np.cumsum(sizes) - sizes)[owner] + within % np.maximum(sizes, 1)[owner]
    digit = within // np.maximum(sizes, 1)[owner]
    weights, good = np.asarray(count), np.asarray(best).astype(np.int64)
    sums, bests = np.zeros((2, CHUNK_DOCUMENTS), np.int64)
    for data, where, line, scale in ((bits, place, row, np.zeros(len(row), np.int64)), (planes, place[spot], owner, digit)):
        byte, bit = np.nonzero(np.unpackbits(data.reshape(-1, 1), axis=1, bitorder="little"))
        document = where[byte].astype(np.int64) * 8 + bit
        np.add.at(sums, document, weights[line[byte]] << scale[byte])
        np.add.at(bests, document, good[line[byte]] << scale[byte])
    held = np.flatnonzero(sums)
    return pa.table({"chunk": pa.repeat(chunk[0], len(held)), "place": held.astype(np.int32), "n_best": bests[held], "count_sum": sums[held]})


def align(documents: DataFrame, tokenizers: Tokenizers, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row ``key``, ``n_a``, ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    A pair's count is the number of documents in which it is linked; ``count_sum`` adds these up over a
    document's links, and ``n_best`` counts the links whose pair has the highest count (or shares it) of
    all pairs with the same A token.  Null and empty texts, and texts that the tokens of A or B do not
    spell exactly, have no tokens: zeros and an empty digest.  Repeated rows count as documents of their
    own; an empty table gives no rows; other columns are not read.
    """
    found, lists = index(documents, tokenizers, text, key)
    counts = pair_counts(lists).select("a", "b", F.col("documents").alias("count"))
    # At most one row for each token of B shares an A token.
    ranked = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    scored = lists.join(ranked, ["a", "b"]).select("chunk", "at", "docs", "more", "count", "best")
    sums = scored.groupBy("chunk").applyInArrow(add_up, "chunk long, place int, n_best long, count_sum long")
    zero = F.lit(0).cast("long")
    return found.join(sums, ["chunk", "place"], "left").select(
        F.col("key").alias(key),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )
