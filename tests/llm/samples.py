"""Made-up documents for the tests: random prose with near-copies, shared passages and odd rows."""

from __future__ import annotations

import random

CLASHING = "key long, mark long, row string, words string, n long, label string, at long, size long, language string"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHING}"


def prose(rng: random.Random, words: int, vocabulary: int = 40) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def texts(seed: int = 1, count: int = 120) -> list[str | None]:
    """Prose in which later texts often copy from earlier ones, and odd texts."""
    rng = random.Random(seed)
    made: list[list[str]] = []
    for _ in range(count):
        text = prose(rng, rng.choice([5, 19, 20, 21, 60, 150]), 3000)
        if made and rng.random() < 0.5:
            other = rng.choice(made)
            start = rng.randrange(max(len(other), 1))
            at = rng.randrange(len(text) + 1)
            text[at:at] = other[start : start + rng.choice([10, 19, 20, 25, 80])] * rng.choice([1, 1, 2])
        if made and rng.random() < 0.2:
            text = [*rng.choice(made)]
            text[rng.randrange(len(text))] = "changed"
        made.append(text)
    odd = [None, "", "   ", "\n\t\n", "x", "é ñ\u00a0ß", "a " * 90, " ".join(made[0]), " ".join(made[0])]
    return [" ".join(t) for t in made] + odd


def documents(spark, found: list[str | None] | None = None):
    """A row for each text, with more columns whose names the operators use themselves."""
    rows = [(i, t, None, None, *[None] * 9) for i, t in enumerate(texts() if found is None else found)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
