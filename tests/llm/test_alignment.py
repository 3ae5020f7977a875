from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from samples import SCHEMA, documents, texts
from sentencepiece import SentencePieceProcessor
from test_bpe import odd_texts
from tokenizers import Tokenizer

from shoplane.llm import alignment
from shoplane.llm.bpe import byte_characters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(found: list[str | None]) -> list[tuple]:
    """Every document encoded whole, all links listed one by one."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    byte_of = byte_characters()
    groups = []
    for text in found:
        text = text or ""
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [
            (i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
            for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))
        ]
        own: list[tuple[list, list]] = []
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            ends = []
            for tokens in (a, b):
                at, reached = 0, []
                for _, token in tokens:
                    at += len(token)
                    reached.append(at)
                ends.append(reached)
            common = set(ends[0]) & set(ends[1])
            cut = [[], []]
            for side, tokens, reached in zip(cut, (a, b), ends):
                side.append([])
                for (token, _), end in zip(tokens, reached):
                    side[-1].append(token)
                    if end in common:
                        side.append([])
            own = list(zip(*cut))[:-1]
        groups.append(own)
    links = [[(x, y) for left, right in own for x in left for y in right] for own in groups]
    count = Counter(pair for own in links for pair in set(own))
    best: Counter[int] = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for own, linked in zip(groups, links):
        spelled = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        out.append((
            sum(len(left) for left, _ in own),
            sum(len(right) for _, right in own),
            len(own),
            len(linked),
            sum(count[p] == best[p[0]] for p in linked),
            sum(count[p] for p in linked),
            hashlib.sha256(spelled.encode()).hexdigest() if own else "",
        ))
    return out


@pytest.fixture(scope="module")
def both(spark):
    return alignment.Tokenizers(spark, *PATHS)


def test_alignment_equals_listing_every_link(spark, both, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_DOCUMENTS", 64)
    short = [t for t in odd_texts() if len(t) < 900]
    found = [*texts(), *short, "a▁b", " x", "x ", "  ", "\n", "a \n b", "=" * 300, "the the the <s> </s> <0x41>", "the the the"]
    rows = alignment.align(documents(spark, found), both).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(found)))
    want = expected(found)
    for row in rows:
        assert tuple(row)[1:] == want[row.doc_id], repr(found[row.doc_id])[:99]


def test_long_texts_repeated_rows_and_empty_tables(spark, both):
    long = ["ab" * 300, "word " * 90_000, "thethethe" * 99]
    rows = alignment.align(documents(spark, long).unionByName(documents(spark, long)), both).collect()
    want = expected([*long, *long])
    assert len(rows) == 6 and all(tuple(r)[1:] == want[r.doc_id] for r in rows)
    assert alignment.align(spark.createDataFrame([], SCHEMA), both).count() == 0


def test_documents_and_links_of_a_pair(spark, both):
    found = ["the the the", "the", None, "other"]
    _, lists = alignment.index(documents(spark, found), both)
    counts = {tuple(r) for r in alignment.pair_counts(lists).select("documents", "links").collect()}
    assert counts == {(2, 4), (1, 1)}
