from __future__ import annotations

import random
import re

import pytest
from samples import SCHEMA, documents, prose, texts

from shoplane.llm import substrings


def kept_words(found: list[str | None], window: int = 20) -> list[tuple[int, int, str]]:
    """Number of words, of removed words, and what is left, by looking at every window in order."""
    seen, out = set(), []
    for text in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            own = tuple(words[i : i + window])
            if own in seen:
                gone.update(range(i, i + window))
            seen.add(own)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def repetitive(seed: int) -> list[str]:
    """Texts over few words, whose passages overlap, repeat inside one text and branch in many ways."""
    rng = random.Random(seed)
    blocks = [prose(rng, rng.choice([1, 3, 7, 20, 30]), 4) for _ in range(6)]
    return [" ".join(w for _ in range(rng.randrange(12)) for w in rng.choice(blocks)) for _ in range(150)]


@pytest.mark.parametrize("found", [texts(1, 200), repetitive(1), repetitive(2), repetitive(3)])
def test_what_is_left_equals_brute_force(spark, found):
    rows = substrings.remove_repeats(documents(spark, found), slots=1 << 13).select("row.doc_id", "n_words", "n_removed", "kept_words").collect()
    got = {doc: rest for doc, *rest in rows}
    for i, want in enumerate(kept_words(found)):
        assert tuple(got[i]) == want, i


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    found = substrings.remove_repeats(rows, slots=1 << 13).select("row.doc_id", "n_removed").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 30), (1, 30), (2, 0), (None, 0)]
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA), slots=1 << 13).count() == 0


def test_a_repeated_row_does_not_lengthen_what_it_shares_with_a_later_text(spark):
    first = [f"a{i}" for i in range(300)]
    found = [" ".join(first), " ".join(first[:80] + [f"b{i}" for i in range(30)]), " ".join(first[200:260])]
    rows = [(i, text) for i, text in enumerate(found)]
    docs = spark.createDataFrame([rows[0], *rows], "doc_id long, text string")
    got = substrings.remove_repeats(docs, slots=1 << 13).select("row.doc_id", "n_words", "n_removed", "kept_words").distinct().collect()
    assert {doc: tuple(rest) for doc, *rest in got} == dict(enumerate(kept_words(found)))


def test_the_rest_of_a_text_keeps_its_lines(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    found = [passage, f" One,\n\n two.\n{passage}\nThree\tfour \n", "no\n copy "]
    got = {r.doc_id: r.kept_text for r in substrings.remove_repeats(documents(spark, found)).select("row.doc_id", "kept_text").collect()}
    assert got == {0: passage, 1: " One,\n\n two.\nThree\tfour \n", 2: "no\n copy "}


def test_only_texts_with_repeats_are_shuffled_to_meet_them(spark, monkeypatch):
    rng, met = random.Random(5), []
    found = [prose(rng, 60, 5000) for _ in range(40)]
    found[30] = found[3]
    split = substrings.split_by_partner

    def watched(*given):
        parts = split(*given)
        met.extend(sorted(r.row.doc_id for r in part.collect()) for part in parts)
        return parts

    monkeypatch.setattr(substrings, "split_by_partner", watched)
    rows = substrings.remove_repeats(documents(spark, found)).select("row.doc_id", "n_removed").collect()
    assert {r.doc_id: r.n_removed for r in rows} == {i: 60 if i == 30 else 0 for i in range(40)}
    assert met == [[30], [i for i in range(40) if i != 30]]
