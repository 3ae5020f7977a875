from __future__ import annotations

import gzip
import os
import random
import zlib
from hashlib import sha256

from shoplane.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, n long"


def test_pages_survive_a_round_trip(spark, tmp_path):
    long, short = "ü<p>" * 60, "short"
    html = [long, None, short, "", long, short, "x" * 3_000_000, long, "WARC/1.1\r\n\r\n\r\n" * 20]
    rows = [(i, f"http://a.example/{i}\r\nX: 1", t, None, None) for i, t in enumerate(html)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    found = {int(r.page): r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(html) and all(r.gap_bytes is None for r in found.values())
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = html.index(text)
        revisit = first != i and len(data) >= 100
        assert found[i].payload_bytes == len(data) and found[i].payload_digest == sha256(data).hexdigest()
        assert (found[i].record_type, found[i].refers_to) == (("revisit", str(first)) if revisit else ("response", None))
        if not revisit:
            assert bytes(found[i].payload) == data
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]
    assert all(b"WARC/1.1" in gzip.open(f).read() for f in files if os.path.getsize(f))


def member(n: int) -> bytes:
    data = warc.record_bytes(str(n), None, b"page %d" % n * 50, sha256(b"page %d" % n * 50).hexdigest(), None)
    return data if n % 3 == 0 else gzip.compress(data)


def test_damage_costs_only_the_records_it_touches():
    rng = random.Random(3)
    for _ in range(60):
        records = [member(n) for n in range(12)]
        data, hit = bytearray(b"".join(records)), set()
        starts = [sum(map(len, records[:n])) for n in range(13)]
        for _ in range(2):
            at = rng.randrange(len(data))
            data[at] ^= 0xFF
            hit.add(max(n for n in range(12) if starts[n] <= at))
        found = list(warc.salvage(bytes(data)))
        kept = {x.headers.get("warc-record-id") for x in found if x.headers}
        assert kept >= {f"<urn:page:{n}>" for n in set(range(12)) - hit}  # some damage to headers is harmless
        assert sum(x.size for x in found) == len(data)


def test_cut_files_and_foreign_bytes_are_gaps():
    data = b"junk" + member(1) + b"\x1f\x8b\x08 no member" + member(2)[:-9]
    found = list(warc.salvage(data))
    assert [bool(x.headers) for x in found] == [False, True, False]
    assert list(warc.salvage(b"")) == []
    assert zlib.crc32(data[found[1].offset : found[1].offset + found[1].size]) == zlib.crc32(member(1))


def test_records_overwritten_by_zeros_are_a_gap():
    first, second, third = (member(n) for n in (1, 2, 4))
    found = list(warc.salvage(first + bytes(len(second)) + third + b"\0"))
    assert [(x.offset, x.size, bool(x.headers)) for x in found] == [
        (0, len(first), True),
        (len(first), len(second), False),
        (len(first + second), len(third), True),
    ]
    assert [x.size for x in warc.salvage(first + bytes(9))] == [len(first), 9]
