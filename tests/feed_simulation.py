"""Sequential catalog feed loading with Python's csv module, used as the brute-force check."""

from __future__ import annotations

import csv
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse(line):
    if line == "":
        return []
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    return rows[0] if rows else []


def price_of(text):
    t = text.strip(" \t\n\r\f\v")
    if not _NUMBER.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if v <= 0 or v >= Decimal(10) ** 16 or not math.isfinite(v):
        return None
    return v


def judge_feed(lines, catalog_names):
    """lines: [(line_no, line)] of one feed. Returns [(line_no, fields, price, error)]."""
    seen = set()
    out = []
    for n, line in sorted(lines):
        fields = parse(line)
        err, price = None, None
        if fields is None or len(fields) != 3:
            err = f"Incorrect number of values on line {n}."
        else:
            price = price_of(fields[2])
            if price is None:
                err = f"Incorrect price on line {n}."
            elif fields[1].lower() in catalog_names or fields[1].lower() in seen:
                err = f"Product {fields[1]} already exists."
            else:
                seen.add(fields[1].lower())
        out.append((n, fields, price, err))
    return out


def load_all(feeds, products, categories, links):
    """feeds: {feed_id: (received_at, [(line_no, line)])}. Mirrors loading feeds one at a time."""
    names = {p[1].lower() for p in products}
    next_pid = max((p[0] for p in products), default=0)
    cat_by_key = {}
    for cid, name in sorted(categories):
        cat_by_key.setdefault(name.lower(), cid)
    next_cid = max((c[0] for c in categories), default=0)
    next_lid = max((k[0] for k in links), default=0)
    verdicts, new_products, new_categories, new_links = {}, [], [], []
    for feed_id in sorted(feeds, key=lambda f: (feeds[f][0], f)):
        judged = judge_feed(feeds[feed_id][1], names)
        errors = [j for j in judged if j[3] is not None]
        if errors:
            verdicts[feed_id] = (False, errors[0][3], None, None)
            continue
        first = next_pid + 1
        for n, fields, price, _ in judged:
            next_pid += 1
            new_products.append((next_pid, fields[1], price))
            names.add(fields[1].lower())
            linked = set()
            for piece in fields[0].split("|"):
                key = piece.lower()
                if key not in cat_by_key:
                    next_cid += 1
                    cat_by_key[key] = next_cid
                    new_categories.append((next_cid, piece))
                cid = cat_by_key[key]
                if cid not in linked:
                    linked.add(cid)
                    next_lid += 1
                    new_links.append((next_lid, next_pid, cid))
        verdicts[feed_id] = (True, None, first, next_pid)
    return verdicts, new_products, new_categories, new_links
