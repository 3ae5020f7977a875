"""Personal data and credentials: known kinds by their form, and unseen identifiers by the words before them.

E-mail addresses, IP addresses, card and phone numbers are found by their form,
credentials by the name they are assigned to.  They are the seeds of a
bootstrap: the one or two words before a seed are a lexical pattern.  Patterns
and the identifiers that follow them form a graph, which Spark scores in rounds.
A pattern scores the share of everything that follows it anywhere in the corpus
that is trusted; an identifier scores the share of its places that good patterns
lead to, so that a number which is common elsewhere stays.  Identifiers that
score well are trusted in the next round, until a round finds no new one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from shoplane.llm.bitmaps import bitmap, holds, mixed
from shoplane.llm.text import word_hashes
from shoplane.session import checkpoint, new_run_dir

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Every number of the other three kinds lies inside one of these.
NUMBERS = re.compile(r"[+0-9][\x20().0-9-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
AROUND = "\"'`()[]{}<>.,;:!?*#$%&|="
LEAST_CHARACTERS = 4
# A value given to a name that stands for a credential; it holds a letter and a digit.
ASSIGNED = re.compile(
    r"(?:token|secret|passwd|password|api[_-]?key|access[_-]?key)[\"']?[\x20\t]*+[:=][\x20\t]*+[\"']?([^\x20\x09-\x0D\"'`,;<>(){}]{8,})", re.IGNORECASE
)
# Numbers written in groups, such as 06 12 34 56 78 or the blocks of an account number.
GROUP = re.compile(r"[(+]?[0-9][0-9()/-]*")
FIRST_GROUP = re.compile(r"[A-Z]{2}[0-9]{2}|[(+]?[0-9][0-9()/-]*")

FOUND = "kind string, start long, end long, value long, one long, two long"
SPANS = "array<struct<kind:string,start:long,end:long>>"
CHAIN = 0x9E3779B97F4A7C15
HELD_PATTERNS = 1 << 20  # patterns that a task adds up before it passes them on


def is_card(number: str) -> bool:
    """14 to 19 digits with a right check digit."""
    digits = [int(c) for c in reversed(number)]
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of everything that has a known form, in order."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for stretch in NUMBERS.finditer(text):
        first, last = stretch.span()
        if last - first < 7:
            continue
        for m in IP.finditer(text, first, last):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text, first, last):
            if is_card(NOT_DIGITS.sub("", m[0])):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text, first, last):
            if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def word_hash(word: str) -> int:
    """The hash that ``word_hashes`` gives a word in lower case (A-Z)."""
    return xxhash.xxh64_intdigest(word.encode().lower())


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair of successive words."""
    return mixed(first * np.uint64(CHAIN) + second)


def secret_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every value that is assigned to the name of a credential."""
    if "=" not in text and ":" not in text:
        return []
    found = [m.span(1) for m in ASSIGNED.finditer(text)]
    return [(a, b) for a, b in found if re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b])]


def unknown_spans(text: str, words: list[tuple[int, int]], taken: set[int]) -> list[tuple[int, int, int]]:
    """Start, end and first word of whatever else holds a digit or an ``@``; number groups in a row are one."""
    found, open_group = [], False
    for n, (start, end) in enumerate(words):
        word = text[start:end]
        if n in taken or word.isalpha() or "@" not in word and not any(map(word.__contains__, "0123456789")):
            open_group = False
            continue
        core = word.strip(AROUND)
        start += word.index(core)
        if open_group and GROUP.fullmatch(core) and word.startswith(core):
            found[-1] = (found[-1][0], start + len(core), found[-1][2])
        else:
            found.append((start, start + len(core), n))
            open_group = FIRST_GROUP.fullmatch(core) is not None
        open_group = open_group and word.endswith(core)
    return [span for span in found if span[1] - span[0] >= LEAST_CHARACTERS]


def identifiers(text: str) -> list[tuple[str | None, int, int, int, int | None, int | None]]:
    """Rows of ``FOUND``: spans of a known form, and others that may be identifiers (their kind is null).

    ``value`` is a hash of the identifier; ``one`` and ``two`` are hashes of the word and the two words before it.
    """
    known = [(start, KINDS[kind], end) for start, kind, end in known_spans(text)]
    known += [(start, SECRET, end) for start, end in secret_spans(text)]
    if not known and "@" not in text and not NUMBERS.search(text):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    starts = [start for start, _ in words]
    spans, taken = [], set()
    for start, kind, end in known:
        first = bisect_right(starts, start) - 1
        spans.append((kind, start, end, first))
        taken.update(range(first, bisect_right(starts, end - 1)))
    spans += [(None, *span) for span in unknown_spans(text, words, taken)]
    rows = []
    for kind, start, end, n in spans:
        before = np.array([word_hash(text[slice(*words[i])]) for i in range(max(n - 2, 0), n)], np.uint64)
        one = int(before[-1:].view(np.int64)[0]) if n else None
        two = int(pair_hash(before[:1], before[1:]).view(np.int64)[0]) if n > 1 else None
        value = np.array([word_hash(text[start:end])], np.uint64).view(np.int64)
        rows.append((kind, start, end, int(value[0]), one, two))
    return rows


def mark(text: Column) -> Column:
    """Tells rows apart that share a key but not a text."""
    return F.xxhash64(text)


def find_identifiers(documents: DataFrame, text: str, key: str) -> DataFrame:
    """Per row the key, the text's mark and ``found``, all that ``identifiers`` gives; kept in the shared folder."""
    kind = documents.schema[key].dataType.simpleString()
    row = pa.struct([("kind", pa.string()), *((name, pa.int64()) for name in ("start", "end", "value", "one", "two"))])
    names = row.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, r)) for r in identifiers(t.as_py() or "")] for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(row))], ["key", "mark", "found"])

    struct = ",".join(part.replace(" ", ":") for part in FOUND.split(", "))
    rows = documents.select(F.col(key).alias("key"), mark(F.col(text)).alias("mark"), F.col(text).alias("text"))
    folder = new_run_dir(documents.sparkSession, "identifiers")
    rows.mapInArrow(run, f"key {kind}, mark long, found array<struct<{struct}>>").write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's counts."""
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def count_followers(documents: DataFrame, patterns: DataFrame, text: str, slots: int) -> DataFrame:
    """How many words of all texts follow each ``pattern``: ``pattern``, ``total``."""
    wanted = documents.sparkSession.sparkContext.broadcast(bitmap(patterns.select("pattern"), slots))

    def rows(patterns: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(patterns.view(np.int64)), pa.array(totals)], ["pattern", "total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for _, hashes, bounds in word_hashes(batch.column(0), lower=True):
                last = np.zeros(len(hashes) + 1, bool)
                last[bounds[1:] - 1] = True  # before the first word this marks the spare place
                single = ~last[:-1]
                double = np.flatnonzero(single[:-1] & single[1:])
                met = np.concatenate([hashes[single], pair_hash(hashes[double], hashes[double + 1])])
                met = met[holds(wanted.value, met)]
                held = add_up([held[0], met], [held[1], np.ones(len(met), np.int64)])
                if len(held[0]) > HELD_PATTERNS:
                    yield rows(*held)
                    held = held[0][:0], held[1][:0]
        yield rows(*held)

    counted = documents.select(text).mapInArrow(run, "pattern long, total long")
    return counted.groupBy("pattern").agg(F.sum("total").alias("total")).join(patterns, "pattern", "left_semi")


def trusted_values(found: DataFrame, documents: DataFrame, text: str, least: float, seeds: int, slots: int) -> DataFrame:
    """``value`` and ``learned`` (its kind) of identifiers of an unknown form that good patterns lead to."""
    contexts = checkpoint(
        found.select(F.explode("found").alias("f"))
        .groupBy("f.value", "f.one", "f.two")
        .agg(F.max("f.kind").alias("kind"), F.count(F.lit(1)).alias("n"))
    )
    patterns = F.explode(F.array("one", "two")).alias("pattern")
    known = contexts.filter(F.col("kind").isNotNull()).groupBy("value").agg(F.min("kind").alias("kind"))
    unknown = contexts.drop("kind").join(known, "value", "left_anti")
    places = unknown.groupBy("value").agg(F.sum("n").alias("places"))
    trusted, learned, totals = checkpoint(known), None, None
    while True:
        led = contexts.drop("kind").join(trusted, "value").select("value", "kind", "n", patterns).filter(F.col("pattern").isNotNull())
        proven = checkpoint(
            led.groupBy("pattern", "kind", "value")
            .agg(F.sum("n").alias("n"))
            .groupBy("pattern", "kind")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"))
            .filter(F.col("values") >= seeds)
        )
        # Only patterns that became eligible in this round are counted in the texts.
        fresh = proven.select("pattern").distinct()
        fresh = fresh if totals is None else fresh.join(totals, "pattern", "left_anti")
        if not fresh.isEmpty():
            counted = count_followers(documents, fresh, text, slots)
            totals = checkpoint(counted if totals is None else totals.unionByName(counted))
        if totals is None:
            break
        score = (F.col("n") / F.col("total")).alias("score")
        good = proven.join(totals, "pattern").select("pattern", F.struct(score, "kind").alias("best")).filter(F.col("best.score") >= least)
        reached = (
            unknown.select("*", patterns)
            .join(good, "pattern")
            .groupBy("value", "one", "two", "n")
            .agg(F.max("best").alias("best"))
            .groupBy("value", "best.kind")
            .agg(F.sum("n").alias("n"))
            .join(places, "value")
            .filter(F.col("n") >= least * F.col("places"))
            .groupBy("value")
            .agg(F.max(F.struct("n", "kind")).alias("best"))
            .select("value", "best.kind")
        )
        new = checkpoint(reached.join(trusted, "value", "left_anti"))
        if new.isEmpty():
            break
        trusted = checkpoint(trusted.unionByName(new))
        learned = new if learned is None else learned.unionByName(new)
    return (trusted.limit(0) if learned is None else learned).select("value", F.col("kind").alias("learned"))


def find_personal_data(
    documents: DataFrame,
    least: float = 0.5,
    seeds: int = 3,
    slots: int = 1 << 27,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Per row ``key``, ``mark``, ``known`` and ``spans``: arrays of kind, start and end (code points, end exclusive).

    ``known`` has the addresses and numbers found by form, ``spans`` also credentials and what the patterns
    add, both in order.  A pattern is good if ``least`` of all that follows it is trusted, and that is ``seeds``
    different identifiers of one kind or more.  What follows counts as an identifier if it holds a digit or an
    ``@``, has four characters or more, and ``least`` of its places in the corpus follow good patterns.
    ``slots`` is the size of a bitmap that no result depends on.
    A null or empty text has no spans.  Repeated rows give repeated results; other columns are not read.
    """
    found = find_identifiers(documents, text, key)
    learned = trusted_values(found, documents, text, least, seeds, slots)
    unknown = found.select("key", "mark", F.explode("found").alias("f")).filter("f.kind is null").select("key", "mark", "f.*").drop("kind")
    added = (
        unknown.join(learned, "value")
        .groupBy("key", "mark")
        .agg(F.collect_set(F.struct(F.col("learned").alias("kind"), "start", "end")).alias("added"))
        .select(F.col("key").alias("own_key"), F.col("mark").alias("own_mark"), "added")
    )
    formed = F.transform(F.filter("found", lambda f: f["kind"].isNotNull()), lambda f: F.struct(f["kind"], f["start"], f["end"]))
    same = F.col("key").eqNullSafe(F.col("own_key")) & F.col("mark").eqNullSafe(F.col("own_mark"))
    joined = found.select("key", "mark", formed.cast(SPANS).alias("formed")).join(added, same, "left")
    order = F.create_map(*[F.lit(x) for place, name in enumerate((*KINDS, SECRET)) for x in (name, place)])
    every = F.concat("formed", F.coalesce("added", F.array().cast(SPANS)))
    keyed = F.transform(every, lambda f: F.struct(f["start"].alias("at"), order[f["kind"]].alias("place"), f.alias("span")))
    spans = F.transform(F.array_sort(keyed), lambda f: f["span"])
    known = F.filter("formed", lambda f: f["kind"] != SECRET)
    return joined.select(F.col("key").alias(key), "mark", known.alias("known"), spans.cast(SPANS).alias("spans"))


def spelled(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


@arrow_udf(StringType())
def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        parts, done = [], 0
        for span in own or []:
            if span["end"] > done:
                if span["start"] >= done:
                    parts += [text[done : span["start"]], f"[{span['kind']}]"]
                done = span["end"]
        out.append(text and "".join([*parts, text[done:]]))
    return pa.array(out, pa.string())


def mask(documents: DataFrame, text: str = "text", key: str = "doc_id", **options: float) -> DataFrame:
    """The documents with ``[email]`` and the like in place of personal data; texts without any stay as they are.

    Spans that overlap are replaced as one.  ``options`` are those of ``find_personal_data``.
    """
    found = find_personal_data(documents, text=text, key=key, **options).filter(F.size("spans") > 0)
    found = found.select(F.col(key).alias("_own_key"), F.col("mark").alias("_own_mark"), F.col("spans").alias("_own_spans")).distinct()
    same = documents[key].eqNullSafe(F.col("_own_key")) & mark(documents[text]).eqNullSafe(F.col("_own_mark"))
    clean = F.when(F.col("_own_spans").isNull(), F.col(text)).otherwise(_masked(text, "_own_spans"))
    return documents.join(found, same, "left").select(*[clean.alias(c) if c == text else documents[c] for c in documents.columns])
