"""Languages of a text by mixture inference.

Letter n-grams of labelled texts give each language a likelihood for any short
stretch of text.  A document is a mixture of stretches: expectation-maximisation
estimates the share of each language, and languages are left out one by one as
long as that improves the likelihood less a penalty for each language used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM = 4  # bytes
BUCKETS = 1 << 16
STRETCH = 64  # n-grams
PART = 1 << 20
SMOOTHING = 0.1
ROUNDS = 20
LEAST = -300.0  # log-likelihood of a stretch against its best language


@dataclass(frozen=True)
class Profiles:
    """Log-likelihood of every n-gram bucket (rows) in every language (columns)."""

    languages: tuple[str, ...]
    scores: np.ndarray


def letters(text: Column) -> Column:
    """Lower-case words of letters between single spaces, as UTF-8 bytes; all else is left out."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " ")
    return F.encode(F.concat(F.lit(" "), plain, F.lit("  ")), "UTF-8")


def grams(text: np.ndarray) -> np.ndarray:
    """The bucket of each n-gram of bytes."""
    size = max(len(text) - GRAM + 1, 0)
    code = np.zeros(size, np.uint32)
    for i in range(GRAM):
        code = (code << np.uint32(8)) | text[i : i + size]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def parts(value: pa.Scalar) -> Iterator[np.ndarray]:
    """A text's n-grams, part by part, so that long texts need little memory."""
    data = np.frombuffer(value.as_buffer(), np.uint8)
    for at in range(0, max(len(data) - GRAM + 1, 0), PART):
        yield grams(data[at : at + PART + GRAM - 1])


def learn(documents: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Count the n-grams of every text whose language is not null.

    The result has one column for each language and does not grow with the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for codes in parts(value):
                    own += np.bincount(codes, minlength=BUCKETS)
        for name, own in counts.items():
            met = np.flatnonzero(own)
            columns = [pa.array([name] * len(met), pa.string()), pa.array(met), pa.array(own[met])]
            yield pa.RecordBatch.from_arrays(columns, ["language", "gram", "n"])

    labelled = documents.filter(F.col(language).isNotNull()).select(F.col(language).cast("string"), letters(F.col(text)))
    counted = labelled.mapInArrow(run, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rows = counted.toArrow().to_pydict()
    languages = tuple(sorted(set(rows["language"])))
    place = {name: i for i, name in enumerate(languages)}
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[rows["gram"], [place[name] for name in rows["language"]]] += rows["n"]
    return Profiles(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def stretches(value: pa.Scalar, scores: np.ndarray) -> np.ndarray:
    """Log-likelihood of each stretch of a text (rows) in each language; a letter counts once, not in every n-gram."""
    found = [np.empty((0, scores.shape[1]))]
    for codes in parts(value):
        found.append(np.add.reduceat(scores[codes], np.arange(0, len(codes), STRETCH), axis=0) / GRAM)
    return np.concatenate(found)


def mixture(likely: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document and its log-likelihood, by expectation-maximisation.

    ``likely`` holds the likelihoods of all documents' stretches, ``starts`` where each document's begin.
    """
    sizes = np.diff(np.append(starts, len(likely)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likely * shares[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, starts, axis=0) / sizes[:, None]
    return shares, np.add.reduceat(np.log((likely * shares[owner]).sum(axis=1)), starts)


def choose(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of the languages that the penalised likelihood selects, for documents of one stretch or more each."""
    likely = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), LEAST))
    sizes = np.diff(np.append(starts, len(likely)))
    penalty = 1 + np.log(sizes * STRETCH) / 2
    allowed = np.ones((len(starts), scores.shape[1]))
    shares, fit = mixture(likely, starts, allowed)
    open_documents = np.arange(len(starts))
    for _ in range(scores.shape[1] - 1):
        fewer = allowed[open_documents]
        used = np.where(fewer > 0, shares[open_documents], np.inf)
        fewer[np.arange(len(open_documents)), used.argmin(axis=1)] = 0
        chosen = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in open_documents])
        own_starts = np.concatenate([[0], np.cumsum(sizes[open_documents])[:-1]])
        new_shares, new_fit = mixture(likely[chosen], own_starts, fewer)
        better = new_fit + penalty[open_documents] >= fit[open_documents]
        open_documents = open_documents[better]
        if not open_documents.size:
            break
        allowed[open_documents], shares[open_documents], fit[open_documents] = fewer[better], new_shares[better], new_fit[better]
    return shares


def identify(documents: DataFrame, profiles: Profiles, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row ``key``, ``language``, ``score`` (its share of the text) and ``shares`` of all languages found.

    A null text, one without letters, and any text if no language was learned
    is ``und`` with score 0 and no shares.  Repeated rows give repeated results
    and other columns are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast((profiles.languages, profiles.scores))
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        for batch in batches:
            known = np.flatnonzero(np.asarray(batch.column(2).to_pylist(), bool)) if names else np.empty(0, np.int64)
            found: list[dict[str, float]] = [{} for _ in range(len(batch))]
            if known.size:
                scored = [stretches(batch.column(1)[int(i)], table) for i in known]
                starts = np.concatenate([[0], np.cumsum([len(s) for s in scored])[:-1]])
                for i, own in zip(known, choose(np.concatenate(scored), starts)):
                    found[i] = {names[j]: float(own[j]) for j in np.argsort(-own, kind="stable") if own[j] > 1e-6}
            best = [next(iter(f.items()), (UNKNOWN, 0.0)) for f in found]
            columns = [
                batch.column(0),
                pa.array([name for name, _ in best], pa.string()),
                pa.array([min(share, 1.0) for _, share in best], pa.float64()),
                pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "language", "score", "shares"])

    rows = documents.select(
        F.col(key).alias("key"),
        letters(F.col(text)).alias("letters"),
        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letters"),
    )
    found = rows.mapInArrow(run, f"key {kind}, language string, score double, shares map<string,double>")
    return found.withColumnRenamed("key", key)
