from __future__ import annotations

import re
from itertools import product

import pytest
from samples import SCHEMA, documents, texts

from shoplane.llm import licenses, queries

HOLDER = "Copyright (c) 2024 Jane Doe, Example Ltd."  # made up for the test


def wording(label: str, holder: str = "THE AUTHORS") -> str:
    """The last template of a label, with its optional regions written out and ``holder`` in the replaceable ones."""
    text = licenses.TEMPLATES.read_text().split(f"= {label}\n")[-1].split("\n= ")[0]
    return re.sub(r"[\[\]]", "", re.sub(r"\{\d+\}", holder, text))


def labels(text: str) -> set[str]:
    own = licenses.Text(licenses.words(text))
    return {t.label for t in licenses.templates() for _ in own.matches(t)}


def test_whole_license_texts_match_and_changed_ones_do_not():
    for label in ("mit", "bsd", "isc", "unlicense", "gpl-3.0", "apache-2.0"):
        assert label in labels(f"Some code.\n{HOLDER}\n{wording(label)}\nmore"), label
    mit = wording("mit")
    assert labels(mit.upper().replace(" ", " * ")) == {"mit"}
    assert labels(mit.replace("free of charge", "for a small fee")) == set()
    assert labels(mit.replace("THE AUTHORS", "THE " * 11)) == set()
    assert labels("Licensed under the Apache License, Version 2.0.") == {"apache-2.0"}
    assert labels("Licensed under the Apache License") == set()


@pytest.mark.parametrize("wording", ["a [b [c] d] e", "[a] b c {2} d", "{2} a b [c {1}]", "[a {1}] [b] c d [a] [b]", "a b"])
def test_matches_equal_those_of_a_regular_expression(wording):
    template = licenses.Template("x", wording)
    pattern = wording.replace("[", "(?:").replace("]", ")?")
    pattern = re.sub(r"\{(\d+)\}", r"(?:\\w){0,\1}", pattern).replace(" ", "")
    key = b"".join(template.key).decode()
    for letters in product("abcde", repeat=6):
        text = "".join(letters)
        if text.count(key) != 1:
            continue
        want = [(a, b) for a in range(7) for b in range(a, 7) if re.fullmatch(pattern, text[a:b])]
        found = list(licenses.Text([c.encode() for c in text]).matches(template))
        assert found == ([(min(a for a, _ in want), max(b for _, b in want))] if want else [])


def plain(text: str | None) -> tuple:
    """Word count and places of the phrases, by looking at every word."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(n, label) for n in range(len(own)) for p, label in queries.LICENSE_PHRASES.items() if own[n : n + len(p.split())] == p.split()]
    places = [n for n, _ in found]
    return len(own), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_every_document_gets_its_phrases_and_labels(spark, tmp_path):
    long = "word " * 200_000 + "the MIT-License"
    found = [*texts(), "CC BY, cc by x cc-by", "apache license", "MIT license" * 3, "A\x00B~é", long, HOLDER + wording("mit")]
    found.append("This work is licensed under the GNU General Public License, version 3.")
    docs = documents(spark, found)
    docs.unionByName(docs.filter("doc_id = 3")).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_licenses(spark, str(tmp_path)).collect()
    assert len(rows) == len(found) + 1
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(found[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    by_id = {r.doc_id: r.labels for r in rows}
    assert by_id[len(found) - 1] == "gpl,gpl-3.0" and by_id[len(found) - 2] == "mit"
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA), queries.LICENSE_PHRASES).count() == 0
