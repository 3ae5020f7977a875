"""Components and co-purchase pairs against union-find and brute-force pair counts."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import pytest

from conftest import assert_same_rows
from shoplane.operators import graph as ops
from shoplane.plans import graph

ACCOUNT = re.compile(r"(0x)?[0-9a-fA-F]{40}")


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _key(account):
    a = account.lower()
    return a[2:] if a.startswith("0x") else a


def test_identity_clusters_match_union_find(spark, base, duck):
    uf = UnionFind()
    for email, acct in duck.execute("SELECT user_email, customer_account FROM shop_order").fetchall():
        uf.union(("e", email.lower()), ("a", _key(acct)))
    for email, acct in duck.execute("SELECT user_email, address FROM order_request").fetchall():
        if acct is not None and ACCOUNT.fullmatch(acct):
            uf.union(("e", email.lower()), ("a", _key(acct)))
    groups = defaultdict(list)
    for node in list(uf.parent):
        groups[uf.find(node)].append(node)
    want = {}
    for members in groups.values():
        emails = sorted(m[1] for m in members if m[0] == "e")
        accounts = sum(1 for m in members if m[0] == "a")
        for e in emails:
            want[e] = (min(emails, key=lambda s: s.encode("utf-8")), len(emails), accounts)
    got = {r.email: (r.cluster_id, r.emails, r.accounts) for r in graph.account_identity_clusters(spark, base).collect()}
    assert got == want


def test_product_clusters_match_brute_force(spark, base, duck):
    baskets = defaultdict(set)
    for order_id, product_id in duck.execute("SELECT order_id, product_id FROM order_line").fetchall():
        baskets[order_id].add(product_id)
    pairs = Counter()
    for items in baskets.values():
        pairs.update(itertools.combinations(sorted(items), 2))
    uf = UnionFind()
    for (a, b), n in pairs.items():
        if n >= 3:
            uf.union(a, b)
    sizes = Counter(uf.find(x) for x in uf.parent)
    want = {x: (uf.find(x), sizes[uf.find(x)]) for x in uf.parent}
    got = {r.product_id: (r.cluster_id, r.cluster_size) for r in graph.copurchase_product_clusters(spark, base).collect()}
    assert got == want


def test_category_pairs_match_expected_sql(spark, base, duck):
    assert_same_rows(graph.category_pair_copurchase(spark, base), duck, ops.CATEGORY_PAIR_COPURCHASE_SQL)


def test_long_chain_converges(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "src long, dst long")
    got = {r.node: r.label for r in ops.connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_pairs_of_large_and_small_orders_equal_brute_force(spark):
    # Made-up baskets: two large orders hold products 1-30; small orders add a few meetings.
    rows = [(1000, p) for p in range(1, 31)] + [(1001, p) for p in range(1, 31)]
    rows += [(1, 1), (1, 2), (2, 1), (2, 2), (3, 5), (3, 6), (4, 7), (4, 8), (5, 7), (5, 8), (6, 7), (6, 8)]
    baskets = spark.createDataFrame(rows, "order_id long, product_id long")
    exact = {}
    from collections import defaultdict

    orders = defaultdict(set)
    for o, p in rows:
        orders[o].add(p)
    for items in orders.values():
        for a, b in itertools.combinations(sorted(items), 2):
            exact[(a, b)] = exact.get((a, b), 0) + 1
    want = {k: v for k, v in exact.items() if v >= 3}
    got = {(r.a, r.b): r.orders for r in ops.copurchase_pairs(baskets, "product_id", 3).collect()}
    assert got == want


@pytest.mark.parametrize(
    "name,sql",
    [
        ("account_identity_clusters", ops.ACCOUNT_IDENTITY_CLUSTERS_SQL),
        ("copurchase_product_clusters", ops.COPURCHASE_PRODUCT_CLUSTERS_SQL),
    ],
)
def test_clusters_match_expected_sql(spark, base, duck, name, sql):
    assert_same_rows(getattr(graph, name)(spark, base), duck, sql)


def test_only_emails_that_share_a_wallet_are_linked(spark):
    # Made-up wallets: w1 is shared by three emails, the others have one owner each.
    pairs = spark.createDataFrame([("a", "w1"), ("b", "w1"), ("c", "w1"), ("c", "w2"), ("d", "w3")], "email string, account string")
    wallets = spark.createDataFrame([("w1", "a", "c"), ("w2", "c", "c"), ("w3", "d", "d")], "account string, first string, last string")
    assert sorted(map(tuple, ops.shared_wallet_links(wallets, pairs).collect())) == [("b", "a"), ("c", "a")]


def test_products_linked_by_a_bestseller_are_not_paired_again(spark, monkeypatch):
    # Made-up baskets: 1-20 are always bought together; 21 and 22 only meet each other; 23 meets 22 twice only.
    rows = [(o, p) for o in range(3) for p in range(1, 21)] + [(o, p) for o in range(3, 6) for p in (21, 22)] + [(3, 23), (4, 23)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    counted = []
    outside = ops.links_outside
    monkeypatch.setattr(ops, "links_outside", lambda *a: counted.append(outside(*a).collect()) or outside(*a))
    found = {r.product_id: (r.cluster_id, r.cluster_size) for r in ops.copurchase_product_clusters(lines).collect()}
    assert found == {**{p: (1, 20) for p in range(1, 21)}, 21: (21, 2), 22: (21, 2)}
    assert [sorted(map(tuple, links)) for links in counted] == [[(21, 22)]]


def test_category_pairs_are_counted_where_lines_are_dealt_out(spark, base, monkeypatch):
    monkeypatch.setattr("shoplane.functions.dealing.ROWS_PER_TASK", 5_000)
    plan = graph.category_pair_copurchase(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(order_id#\d+L, 11\), REPARTITION_BY_NUM", plan)) == 2
    assert "hashpartitioning(order_id" not in re.sub(r"hashpartitioning\(order_id#\d+L, 11\), REPARTITION_BY_NUM", "", plan)
