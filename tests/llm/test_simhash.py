from __future__ import annotations

import random
import re

import pytest
import xxhash
from samples import SCHEMA, documents, texts

from shoplane.llm import simhash


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints: list[int], radius: int) -> list[int]:
    """Smallest position reachable from each one, by comparing all pairs."""
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("crowd", [4096, 2])
def test_groups_equal_those_from_all_pairs(spark, crowd):
    found = [*texts(), "A b C D e", "a b c d e"]
    rows = {r.doc_id: r for r in simhash.group_copies(documents(spark, found), crowd=crowd).collect()}
    prints = [fingerprint(t) for t in found]
    assert [rows[i].print % (1 << 64) for i in range(len(found))] == prints
    assert [rows[i].component_id for i in range(len(found))] == components(prints, 4)


@pytest.mark.parametrize("crowd", [4096, 3])
def test_no_link_between_fingerprints_is_missed(spark, crowd):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(200):
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6])):
            value ^= 1 << bit
        prints.append(value)
    prints = list(dict.fromkeys(prints))
    rows = spark.createDataFrame([(i, simhash.signed(p)) for i, p in enumerate(prints)], "key long, print long")
    chosen = dict(simhash.choose_first(rows, rows.key, 4, crowd).collect())
    assert [chosen[simhash.signed(p)] for p in prints] == components(prints, 4)


def test_one_row_of_each_group_stays(spark):
    found = texts()
    prints = [fingerprint(t) for t in found]
    docs = documents(spark, found)
    kept = simhash.drop_copies(docs.unionByName(docs.limit(7)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(prints, 4)))
    nameless = spark.createDataFrame([(None, "a b"), (None, "c d"), (None, "a b"), (3, "a b")], "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_copies(nameless).collect()) == ["a b", "c d"]
    assert simhash.drop_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_that_are_not_to_a_smallest_partner_still_join(spark):
    # 9 links to 1 and 5, 8 to 2 and 5: only the links to 5, which neither prefers, join the two.
    links = [(9, 1), (5, 9), (8, 2), (8, 5), (7, 7), (9, 1)]
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 5, 7, 8, 9, 11)], "print long")
    found = simhash.components(nodes, spark.createDataFrame(links, "src long, dst long"))
    assert dict(found.collect()) == {1: 1, 2: 1, 5: 1, 8: 1, 9: 1, 7: 7, 11: 11}
