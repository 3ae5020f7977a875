"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that its encoding ends
with.  An automaton over the vocabulary gives the tokens that end at each byte,
longest first; the first one that may stand beside the last token of the
shorter prefix is stored, and following the stored tokens back from the end
gives the ids.  Two tokens may stand side by side if no merge across their
border comes before the merges that made them.  The work grows with the length
of a word, also for words of millions of characters.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from shoplane.llm.text import lists

PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Below this character, and in common punctuation, all Unicode versions agree on what is a letter or a number.
SETTLED = r"[\x00-԰‐-‧‰-⁞€]*"
CACHED_WORDS = 200_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, with the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def token_bytes(parsed: dict) -> list[bytes]:
    """The bytes that each id of a parsed ``tokenizer.json`` file stands for, special tokens included."""
    byte_of = byte_characters()
    ids, special = parsed["model"]["vocab"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
    spelled = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        spelled[i] = bytes(byte_of[c] for c in token)
    for token, i in special.items():
        spelled[i] = token.encode()
    return spelled


class Vocabulary:
    """A byte-level BPE vocabulary read from the text of a ``tokenizer.json`` file."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or parsed["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        if any(t[flag] for t in parsed["added_tokens"] for flag in ("lstrip", "rstrip", "single_word")):
            raise ValueError("added tokens that take in white space or whole words are not supported")
        ids = model["vocab"]
        self.bytes = token_bytes(parsed)
        self.rank = [-1] * len(self.bytes)  # of the merge that makes a token
        self.halves: list[tuple[int, int]] = [(-1, -1)] * len(self.bytes)
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            made = ids[left + right]
            self.merges[ids[left], ids[right]] = self.rank[made] = rank
            self.halves[made] = (ids[left], ids[right])
        self.automaton = ahocorasick.Automaton()
        for i in ids.values():
            self.automaton.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether an encoding may hold ``left`` directly before ``right``.

        Undoes the merges inside both, latest first (of equal ones the right one,
        as merging goes from left to right), and looks at each pair that met at the border.
        """
        before = len(self.merges)
        while True:
            merge = self.merges.get((left, right))
            if merge is not None and merge < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one piece of a split text."""
        data = word.encode()
        last = [-1] * (len(data) + 1)
        sizes = [0] * (len(data) + 1)
        known = self.compatible
        for end, (token, size) in self.automaton.iter(data.decode("latin-1")):
            end += 1
            if last[end] >= 0:
                continue
            if size < end:
                pair = (last[end - size], token)
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.side_by_side(*pair)
                if not fits:
                    continue
            last[end], sizes[end] = token, size
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        return ids[::-1]


class Words(dict):
    """Packed ids of the words met lately.

    When it is full its words become the older ones, of which only those that are met again stay.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.pop(word, None)
        if packed is None:
            packed = np.array(self.vocabulary.encode_word(word), dtype=np.int32).tobytes()
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(self.vocabulary.compatible) >= 4 * CACHED_WORDS:
            self.vocabulary.compatible.clear()
        if len(word) < 100:
            self[word] = packed
        return packed


def text_encoder(vocabulary: Vocabulary):
    """A function from a text to its packed 32-bit ids."""
    piece, settled = regex.compile(PIECE), re.compile(SETTLED)
    library = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    special = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
    known = Words(vocabulary)

    def pieces(text: str) -> list[str]:
        if settled.fullmatch(text):
            return piece.findall(text)
        return [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)]

    def encode(text: str) -> bytes:
        if not vocabulary.special or not any(token in text for token in vocabulary.special):
            return b"".join(map(known.__getitem__, pieces(text)))
        out = []
        for n, part in enumerate(special.split(text)):
            if n % 2:
                out.append(np.int32(vocabulary.special[part]).tobytes())
            else:
                out += map(known.__getitem__, pieces(part))
        return b"".join(out)

    return encode


def text_decoder(definition: str):
    """A function from an array of lists of ids to their texts."""
    spelled = token_bytes(json.loads(definition)).__getitem__

    def decode(ids: pa.Array) -> pa.Array:
        values, starts = lists(ids)
        # Text by text: as Python numbers the ids of a whole batch would take many times their size.
        parts = (values[a:b].tolist() for a, b in zip(starts[:-1], starts[1:]))
        return pa.array([b"".join(map(spelled, part)).decode("utf-8", "replace") for part in parts], pa.string())

    return decode


class Tokenizer:
    """Encodes and decodes columns with the vocabulary in a ``tokenizer.json`` file.

    The file (a few MB) is read once by the calling program and sent to the executors.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Ids of a whole text; special tokens written in a text count as such. Null and empty texts have none."""
        definition = self.definition

        @arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = text_encoder(Vocabulary(definition.value))
            for batch in batches:
                packed = [encode(t.as_py() or "") for t in batch]
                starts = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(packed), np.int32)))

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The text that ids stand for, special tokens included; bytes that are not UTF-8 give U+FFFD. Null gives ''."""
        definition = self.definition

        @arrow_udf("string")
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(text_decoder(definition.value), batches)

        return text(ids)
