"""Field parsing in the JVM against Python references on many random strings."""

from __future__ import annotations

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from feed_simulation import parse, price_of
from shoplane.functions.parsing import parse_integer, parse_price
from shoplane.sources.feeds import split_fields

_INT = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")


def _random_strings(alphabet: list[str], n: int, seed: int, max_len: int = 12) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def test_csv_split_matches_python_csv(spark):
    # Made-up lines over an alphabet of quotes, commas, spaces and letters.
    lines = _random_strings(['"', '"', ",", ",", "a", "b", " ", "é", "|"], 400, seed=11)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == parse(line), (line, got[i], parse(line))


def _int_reference(text):
    m = _INT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def test_integer_and_price_parsing(spark):
    # Made-up field values: digits, signs, dots, exponents, spaces and junk.
    values = _random_strings(["1", "2", "0", "9", "-", "+", ".", "e", " ", "x", "_"], 400, seed=5, max_len=8)
    values += ["20000000000", "99999999999999999999", " 7 ", "1e2", "nan", "inf", "0.005", "2.675", "", "1_000"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(values)], "i int, s string")
    rows = {r.i: r for r in df.select("i", parse_integer("s").alias("n"), parse_price("s").alias("p")).collect()}
    for i, text in enumerate(values):
        assert rows[i].n == _int_reference(text), text
        want = price_of(text)
        got = rows[i].p
        if want is None:
            assert got is None or got <= 0, (text, got)
        else:
            assert got == want, (text, got, want)
    assert rows[values.index("2.675")].p == Decimal("2.68")


def test_email_and_account_patterns_match_python_re(spark):
    from shoplane.functions.parsing import ACCOUNT_PATTERN, EMAIL_PATTERN, is_account

    # Made-up addresses over a small alphabet, plus a few hand-picked ones.
    emails = _random_strings(["a", "B", "1", ".", "_", "-", "@", "c", "o", "m", "é"], 400, seed=7, max_len=14)
    emails += ["a@b.com", "a.b@c.de", "a..b@c.de", "a@b.c", "-a@b.com", "a@b.com.", "a@b-c.org"]
    accounts = ["0x" + "a" * 40, "A" * 40, "0X" + "a" * 40, "0x" + "g" * 40, "0x" + "a" * 39, "", "0xabc"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(emails)], "i int, s string")
    got = {r.i: r.ok for r in df.select("i", F.col("s").rlike(EMAIL_PATTERN).alias("ok")).collect()}
    assert got == {i: re.search(EMAIL_PATTERN, s) is not None for i, s in enumerate(emails)}
    df = spark.createDataFrame([(i, s) for i, s in enumerate(accounts)], "i int, s string")
    got = {r.i: r.ok for r in df.select("i", is_account("s").alias("ok")).collect()}
    assert got == {i: re.search(ACCOUNT_PATTERN, s) is not None for i, s in enumerate(accounts)}
