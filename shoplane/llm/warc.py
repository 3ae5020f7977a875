"""WARC archives: write pages as compressed records, and read archives back past damage.

Every record is a gzip member of its own.  Records whose payload equals that of
an earlier page are written as short revisit records.  The reader checks each
record; after a failed check it searches for the next member or version line
that starts a valid record, goes on from there, and reports the skipped bytes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/\d+\.\d+\r\n")
END = b"\r\n\r\n"
PAGE = "urn:page:"
FILE_BYTES = 8 << 20
READ_BYTES = 1 << 14

RECORD = (
    "file string, offset long, gap_bytes long, record_type string, page string, refers_to string, url string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def record_bytes(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit without."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
    block = http if refers_to else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{PAGE}{page}>",
        f"WARC-Target-URI: {address}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        f"WARC-Block-Digest: sha256:{sha256(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines.append(f"WARC-Refers-To: <{PAGE}{refers_to}>")
    return "\r\n".join(lines).encode() + END + block + END


def write_archives(pages: DataFrame, path: str, least: int = 100, html: str = "html", url: str = "url", key: str = "page_id") -> None:
    """Write a record per row into archive files under ``path``, a new folder.

    Of rows whose payloads are equal and have ``least`` bytes or more, the one
    with the smallest key holds the payload and the others refer to it; of rows
    that share that key too, each holds it.  A null payload is written as an
    empty one.  A null key is written as ``null``.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(
        F.coalesce(F.col(key).cast("string"), F.lit("null")).alias("page"),
        F.col(key).alias("order"),
        F.col(url).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    large = F.length("payload") >= least
    firsts = rows.filter(large).groupBy("digest").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.filter("n > 1").select("digest", "first")
    refers = F.when(large & (F.col("order") != F.col("first")), F.col("first").cast("string"))
    resolved = rows.join(firsts, "digest", "left").select("page", "url", "payload", "digest", refers.alias("refers_to"))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, size = [], 0
        for frame in frames:
            for page, address, body, digest, refers_to in frame.itertuples(index=False):
                gzip = zlib.compressobj(6, wbits=31)
                member = gzip.compress(record_bytes(page, address, bytes(body), digest, refers_to)) + gzip.flush()
                members.append(member)
                size += len(member)
                if size >= FILE_BYTES:
                    yield pd.DataFrame({"archive": [b"".join(members)]})
                    members, size = [], 0
        if members:
            yield pd.DataFrame({"archive": [b"".join(members)]})

    # The text writer stores a string's bytes as they are and ends it with a zero byte, which gzip readers take as padding.
    archives = resolved.mapInPandas(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


@dataclass
class Found:
    """A record, or a gap of bytes that no valid record covers."""

    offset: int
    size: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def parse_record(data: bytes, at: int = 0) -> Found | None:
    """The record at ``at`` if its lengths and digests are right."""
    version, head = VERSION.match(data, at), data.find(END, at)
    if not version or head < 0:
        return None
    fields = (line.partition(":") for line in data[version.end() : head].decode("utf-8", "replace").split("\r\n"))
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    start = head + len(END)
    end = start + int(length)
    block = data[start:end]
    if data[end : end + len(END)] != END:
        return None
    wanted = headers.get("warc-block-digest", "")
    if wanted.startswith("sha256:") and wanted[7:] != sha256(block).hexdigest():
        return None
    payload = block.partition(END)[2] if headers.get("content-type", "").startswith("application/http") else block
    return Found(at, end + len(END) - at, headers, payload)


def read_member(data: bytes, at: int) -> Found | None:
    """The record in the gzip member at ``at`` if the member is whole and holds just that record."""
    gzip, parts, end = zlib.decompressobj(wbits=31), [], at
    while not gzip.eof and end < len(data):
        part = data[end : end + READ_BYTES]
        end += len(part)
        try:
            parts.append(gzip.decompress(part))
        except zlib.error:
            return None
    plain = b"".join(parts)
    found = parse_record(plain) if gzip.eof else None
    if found is None or found.size != len(plain):
        return None
    return Found(at, end - len(gzip.unused_data) - at, found.headers, found.payload)


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive in order, and the gaps between them.

    Only a single zero byte at the end is no gap: archives are written with one.
    """
    at = gap = 0
    while at < len(data):
        found = read_member(data, at) if data.startswith(MEMBER, at) else parse_record(data, at)
        if found is None:
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if at > gap:
            yield Found(gap, at - gap)
        yield found
        at = gap = at + found.size
    if data[gap:] not in (b"", b"\0"):
        yield Found(gap, len(data) - gap)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record under ``path``, and one per gap (``gap_bytes`` is set, all but its place is null).

    A file is read by one task, as archives are written in files of bounded size.
    """

    def unnamed(name: str | None) -> str | None:
        return name.strip("<>").removeprefix(PAGE) if name else None

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, data in frame.itertuples(index=False):
                rows = []
                for x in salvage(bytes(data)):
                    h = x.headers
                    length = h.get("warc-payload-length", "" if x.payload is None else str(len(x.payload)))
                    rows.append((
                        file, x.offset, None if h else x.size, h.get("warc-type"), unnamed(h.get("warc-record-id")),
                        unnamed(h.get("warc-refers-to")), h.get("warc-target-uri"), int(length) if length else None,
                        h.get("warc-payload-digest", "").removeprefix("sha256:") or None, x.payload,
                    ))
                    if len(rows) >= 500:
                        yield table(rows)
                        rows = []
                yield table(rows)

    names = [part.split()[0] for part in RECORD.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({n: "Int64" for n in ("offset", "gap_bytes", "payload_bytes")})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(run, RECORD)
