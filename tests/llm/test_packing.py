from __future__ import annotations

import random
from collections import defaultdict

from samples import prose

from shoplane.llm import packing, queries


def test_every_piece_goes_to_the_tightest_bin_without_conflict():
    rng = random.Random(7)
    pieces = sorted(((rng.randrange(1, 101), rng.randrange(4), rng.randrange(30)) for _ in range(600)), reverse=True)
    held: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for (length, source, cluster), (chosen, place) in zip(pieces, packing.best_fit(pieces, 100)):
        fitting = []
        for number, own in held.items():
            room = 100 - sum(p[0] for p in own)
            of_source = sum(p[0] for p in own if p[1] == source)
            if room >= length and (not of_source or of_source + length <= 50) and all(p[2] != cluster for p in own):
                fitting.append((room, number))
        assert place == len(held[chosen]) and (min(fitting)[1] if fitting else len(held) - 1) == chosen
        held[chosen].append((length, source, cluster))


def test_a_source_never_grows_past_its_share():
    assert [b for b, _ in packing.best_fit([(1000, 0, 0), (1000, 0, 1), (1000, 1, 2), (24, 0, 3)], 2048)] == [0, 1, 0, 0]


def test_whole_documents_are_packed_once(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 1, 30, 700, 2048, 5000]), rng.choice(["a", "b", None]), rng.choice(["x", "y", None]), 1) for i in range(900)]
    rows += [(None, 40, "a", "z", 1), (5000, None, "a", "x", 1), (3, rows[3][1], "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster string, shard long")
    packed = packing.pack(docs, shard_pieces=200).toPandas()
    assert packed.groupby("bin_id").length.sum().le(2048).all()
    assert (packed.groupby("bin_id").length.transform("sum") == packed.bin_filled).all()
    assert packed.length.sum() == sum(r[1] or 0 for r in rows)
    clusters = packed.merge(docs.dropDuplicates(["doc_id"]).toPandas()[["doc_id", "cluster"]], on="doc_id")
    small = clusters[clusters.cluster.notna() & (clusters.doc_id != 3)]
    assert not small.duplicated(["bin_id", "cluster"]).any()
    assert packing.pack(docs.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(9)
    first = prose(rng, 150, 3000)
    found = [" ".join([*first[:i], "changed", *first[i + 1 :]]) for i in (0, 149)] + [" ".join(prose(rng, 40, 3000)) for _ in range(3)]
    rows = [(i, text, f"s{i}") for i, text in enumerate([*found, found[0]])] + [(None, found[1], "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.training_sequences(spark, str(tmp_path)).toPandas()
    copies = packed[packed.doc_id.isin([0, 1, 5]) | packed.doc_id.isna()]
    assert len(copies.drop_duplicates("doc_id")) == 4 and not copies[copies.start == 0].duplicated("bin_id").any()
