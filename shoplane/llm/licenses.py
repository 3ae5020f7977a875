"""License wordings in texts, found by matching templates with optional and replaceable regions.

A template becomes an automaton over words: optional regions may be stepped
over, and replaceable ones take any words up to their length.  Everything else
must stand in the text word for word, however it is punctuated or capitalised.

The longest run of words that a template cannot do without is looked up in the
text first.  From each place where it stands, one automaton reads on and one
reads backwards, so a text is never read for a template that it cannot match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATES = Path(__file__).with_name("license_templates.txt")
# What stands between words: ASCII characters other than letters and digits. A-Z count as a-z.
AS_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
MARKUP = re.compile(rb"[\[\]]|\{\d+\}|[^\[\]{}\s]+")

MATCH = "array<struct<label: string, start: long, end: long>>"
FOUND = f"n_words long, phrases {MATCH}, licenses {MATCH}"


def words(text: str) -> list[bytes]:
    return text.encode().translate(AS_WORDS).split()


class Automaton:
    """Reads words one by one; a state is a place in the template. ``None`` stands for any word."""

    def __init__(self, steps: list[bytes | None], skips: list[tuple[int, int]]) -> None:
        self.steps = steps
        reached = [{n} for n in range(len(steps) + 1)]
        for start, end in sorted(skips, reverse=True):
            reached[start] |= reached[end]
        self.reached = [frozenset(r) for r in reached]

    def longest(self, text: Iterable[bytes]) -> int | None:
        """How many words from the start of ``text`` match at most, or none if it does not match."""
        active, best, steps, end = self.reached[0], None, self.steps, len(self.steps)
        if end in active:
            best = 0
        for n, word in enumerate(text, 1):
            active = set().union(*[self.reached[s + 1] for s in active if s < end and steps[s] in (None, word)])
            if end in active:
                best = n
            if not active:
                break
        return best


class Template:
    def __init__(self, label: str, wording: str) -> None:
        steps: list[bytes | None] = []
        skips, opened = [], []
        for part in MARKUP.findall(wording.encode()):
            if part == b"[":
                opened.append(len(steps))
            elif part == b"]":
                skips.append((opened.pop(), len(steps)))
            elif part.startswith(b"{"):
                end = len(steps) + int(part[1:-1])
                skips += [(n, end) for n in range(len(steps), end)]
                steps += [None] * (end - len(steps))
            else:
                steps += part.translate(AS_WORDS).split()
        if opened:
            raise ValueError(f"a region of the template for {label} does not end")
        needed = [not any(a <= n < b for a, b in skips) for n in range(len(steps))]
        runs, start = [(0, 0)], 0
        for n in range(len(steps) + 1):
            if n == len(steps) or not needed[n]:
                runs.append((start, n))
                start = n + 1
        first, last = max(runs, key=lambda run: run[1] - run[0])
        if first == last:
            raise ValueError(f"the template for {label} has no words that must stand in a text")
        self.label, self.key = label, steps[first:last]
        self.after = Automaton(steps[last:], [(a - last, b - last) for a, b in skips if a >= last])
        self.before = Automaton(steps[:first][::-1], [(first - b, first - a) for a, b in skips if b <= first])


def templates(path: Path | str = TEMPLATES) -> list[Template]:
    """The templates in a file: ``= label``, then the wording with ``[optional]`` and ``{n}`` replaceable words."""
    text = "\n".join(line for line in Path(path).read_text(encoding="utf-8").split("\n") if not line.startswith("#"))
    return [Template(*part.split("\n", 1)) for part in re.split(r"^= ", text, flags=re.M)[1:]]


@dataclass
class Text:
    """The words of a text, and the same joined by spaces for quick searches."""

    words: list[bytes]

    def __post_init__(self) -> None:
        self.joined = b" " + b" ".join(self.words) + b" "

    def places(self, phrase: list[bytes]) -> Iterator[int]:
        """Numbers of the words where ``phrase`` starts."""
        sought = b" " + b" ".join(phrase) + b" "
        at, number, counted = self.joined.find(sought), 0, 0
        while at >= 0:
            number += self.joined.count(b" ", counted, at)
            counted = at
            yield number
            at = self.joined.find(sought, at + 1)

    def matches(self, template: Template) -> Iterator[tuple[int, int]]:
        """Start and end of the matches of a template, each as long as it can be; none starts inside the one before."""
        reached = 0
        for start in self.places(template.key):
            if start < reached:
                continue
            end = start + len(template.key)
            # The slices are no longer than the template, so that long texts are not copied at each place.
            on = template.after.longest(self.words[end : end + len(template.after.steps)])
            back = template.before.longest(self.words[max(start - len(template.before.steps), reached) : start][::-1])
            if on is not None and back is not None:
                reached = end + on
                yield start - back, reached


def find_licenses(
    documents: DataFrame, phrases: dict[str, str], known: list[Template] | None = None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Per row ``key``, ``n_words``, and where ``phrases`` (wording: label) and license templates stand.

    ``phrases`` and ``licenses`` list label, first word and the word after the last, counted from 0.  Phrases
    are listed at all their places, also where these overlap.  Null and empty texts have no words; repeated rows
    give repeated results; an empty table gives none; other columns are not read.
    """
    sought = [(label, words(phrase)) for phrase, label in phrases.items()]
    known = templates() if known is None else known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, stated, licensed = [], [], []
            for value in batch.column(1):
                own = Text(words(value.as_py() or ""))
                sizes.append(len(own.words))
                stated.append([(label, n, n + len(phrase)) for label, phrase in sought for n in own.places(phrase)])
                licensed.append([(t.label, *span) for t in known for span in own.matches(t)])
            columns = [pa.array(sizes, pa.int64()), *(pa.array(named(x), kind) for x in (stated, licensed))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_words", "phrases", "licenses"])

    def named(found: list[list[tuple]]) -> list[list[dict]]:
        return [[{"label": label, "start": start, "end": end} for label, start, end in own] for own in found]

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {FOUND}").withColumnRenamed("key", key)
