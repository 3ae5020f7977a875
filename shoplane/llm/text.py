"""Words of a text and small helpers shared by the text operators.

A word is a maximal run of characters other than ASCII white space (space and
the five control characters from tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
WORDS_AT_ONCE = 1 << 17


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A 64-bit hash for each word, a few texts at a time, so that the arrays stay small.

    Gives the place of the first text, the hashes of all words, and where each
    text's words start (with the end last).  ``lower`` takes A-Z as a-z.
    """
    first, found, bounds = 0, [], [0]
    for n, text in enumerate(texts):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        own = (data.lower() if lower else data).split()
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
        bounds.append(bounds[-1] + len(own))
        if bounds[-1] >= WORDS_AT_ONCE or n + 1 == len(texts):
            yield first, np.concatenate(found), np.array(bounds)
            first, found, bounds = n + 1, [], [0]


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in one array, and where each row's values start (with the end last)."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    return np.asarray(column.flatten()), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
