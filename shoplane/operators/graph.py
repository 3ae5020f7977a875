"""Connected components and co-purchase pairs over DataFrames.

Components use minimum-label propagation with pointer jumping: every node
starts as its own label; each round a node takes the smallest label among
itself and its neighbours, then the label of its label.  Labels only shrink
and stay inside the component, so the loop ends when no label changes, with
every node labelled by the smallest node id of its component.  Each round is a
join and a grouped ``min`` (partially aggregated, so a hub node with millions
of edges costs one row per task), and its result is checkpointed to keep the
lineage short.  There is no cap on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.dealing import deal_out, tasks_for
from shoplane.functions.parsing import account_key, fold, is_account
from shoplane.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label of every node in ``edges(src, dst)``: the smallest node of its component."""
    both = checkpoint(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    labels = checkpoint(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        smallest = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        jumped = smallest.join(
            smallest.select(F.col("node").alias("label"), F.col("label").alias("_via")), "label", "left"
        ).select("node", F.least("label", F.coalesce("_via", "label")).alias("label"))
        jumped = checkpoint(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "node")
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def shared_wallet_links(wallets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links from each email to the smallest one that uses the same account; an account of one email links nothing."""
    shared = wallets.filter(F.col("first") != F.col("last"))
    return (
        pairs.join(shared, "account")
        .filter(F.col("email") != F.col("first"))
        .select(F.col("email").alias("src"), F.col("first").alias("dst"))
        .distinct()
    )


def account_identity_clusters(shop_order: DataFrame, order_request: DataFrame) -> DataFrame:
    """Group buyer emails that share wallet accounts, directly or through chains of them.

    Most accounts belong to one email, so only emails that share one enter the search for components.
    """
    stored = shop_order.select(fold("user_email").alias("email"), account_key("customer_account").alias("account"))
    requested = order_request.filter(is_account("address")).select(
        fold("user_email").alias("email"), account_key("address").alias("account")
    )
    pairs = checkpoint(stored.unionByName(requested).filter(F.col("email").isNotNull()).distinct())
    wallets = (
        pairs.filter(F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.min("email").alias("first"), F.max("email").alias("last"))
    )
    labels = connected_components(checkpoint(shared_wallet_links(wallets, pairs)))
    # An account counts at its smallest email, so once in its cluster.
    owned = wallets.groupBy(F.col("first").alias("email")).agg(F.count(F.lit(1)).alias("_owned"))
    members = checkpoint(
        pairs.select("email")
        .distinct()
        .join(labels.withColumnRenamed("node", "email"), "email", "left")
        .join(owned, "email", "left")
        .select("email", F.coalesce("label", "email").alias("cluster_id"), "_owned")
    )
    per_cluster = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("emails"),
        F.coalesce(F.sum("_owned"), F.lit(0)).cast("bigint").alias("accounts"),
    )
    return members.join(per_cluster, "cluster_id").select("email", "cluster_id", "emails", "accounts")


def copurchase_pairs(baskets: DataFrame, item: str, min_orders: int) -> DataFrame:
    """Pairs of distinct items (a < b) that share at least ``min_orders`` distinct orders.

    ``baskets`` holds (order_id, item) rows, which may repeat.  An order's items are
    gathered in one row and paired there, so this suits items of which there are few,
    such as categories.
    """
    orders = baskets.groupBy("order_id").agg(F.collect_set(item).alias("_items"))
    first = orders.select("_items", F.explode("_items").alias("a"))
    met = first.select("a", F.explode(F.filter("_items", lambda other: other > F.col("a"))).alias("b"))
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).cast("bigint").alias("orders")).filter(F.col("orders") >= min_orders)


def category_pair_copurchase(
    order_line: DataFrame, shop_order: DataFrame, product_link: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Category pairs touched together by at least ``min_orders`` completed orders.

    An order touches at most every category of the taxonomy, so the pairs one
    order emits are bounded by the taxonomy size, not by its number of lines.
    Lines are dealt out by order once; all steps up to the counts of pairs keep
    that layout.
    """
    tasks = tasks_for(order_line)
    done = shop_order.filter(F.col("status") == "COMPLETE").select("order_id")
    touched = order_line.join(product_link.select("product_id", "category_id"), "product_id").select("order_id", "category_id")
    baskets = deal_out(touched, tasks, "order_id").join(deal_out(done, tasks, "order_id"), "order_id", "left_semi")
    return copurchase_pairs(baskets, "category_id", min_orders).select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), "orders"
    )


def bestseller_links(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Links from products to the most widely bought product of their orders, if they share ``min_orders`` such orders.

    ``baskets`` holds distinct (order_id, product_id) rows with ``_n``, the number of orders of the product.
    """
    top = F.max(F.struct("_n", "product_id")).over(Window.partitionBy("order_id"))["product_id"]
    return (
        baskets.select(F.col("product_id").alias("src"), top.alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .filter(F.col("_orders") >= min_orders)
        .select("src", "dst")
    )


def links_outside(baskets: DataFrame, inside: DataFrame, min_orders: int) -> DataFrame:
    """Links of products that share ``min_orders`` orders, except those between two products of ``inside``."""
    tagged = baskets.join(inside.select("product_id", F.lit(True).alias("_inside")), "product_id", "left")
    left = tagged.filter(F.col("_inside").isNull()).select("order_id", F.col("product_id").alias("src"))
    right = tagged.select("order_id", F.col("product_id").alias("dst"), "_inside")
    return (
        left.join(right, "order_id")
        .filter(F.col("_inside").isNotNull() | (F.col("src") < F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .filter(F.col("_orders") >= min_orders)
        .select("src", "dst")
    )


def copurchase_product_clusters(order_line: DataFrame, min_orders: int = 3) -> DataFrame:
    """Products linked by being bought together in at least ``min_orders`` orders, grouped by component.

    Most products hang together through bestsellers.  These links are found first, in
    one row per line; pairs within the largest component so found cannot change any
    component and are not counted.
    """
    baskets = order_line.select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_orders)
    kept = baskets.join(frequent, "product_id")
    joined = connected_components(checkpoint(bestseller_links(kept, min_orders)))
    sizes = joined.groupBy("label").agg(F.count(F.lit(1)).alias("_size"))
    largest = sizes.agg(F.max_by("label", F.struct("_size", "label"))).first()[0]
    inside = joined.filter(F.col("label") == F.lit(largest)).select(F.col("node").alias("product_id"))
    links = links_outside(kept.select("order_id", "product_id"), inside, min_orders)
    known = joined.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    labels = connected_components(checkpoint(known.unionByName(links)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


CATEGORY_PAIR_COPURCHASE_SQL = """
WITH b AS (
  SELECT DISTINCT l.order_id, k.category_id
  FROM order_line l
  JOIN shop_order o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_link k ON k.product_id = l.product_id)
SELECT x.category_id AS category_a, y.category_id AS category_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.category_id < y.category_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""

# Expected-result SQL (DuckDB): components by recursive reachability, fine for the test tables.
ACCOUNT_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE
pairs AS (
  SELECT DISTINCT 'e:' || lower(user_email) AS e, 'a:' || regexp_replace(lower(customer_account), '^0x', '') AS a
  FROM shop_order
  UNION
  SELECT DISTINCT 'e:' || lower(user_email), 'a:' || regexp_replace(lower(address), '^0x', '')
  FROM order_request WHERE regexp_full_match(address, '(0x)?[0-9a-fA-F]{40}')),
edges AS (SELECT e AS src, a AS dst FROM pairs UNION SELECT a, e FROM pairs),
reach(node, label) AS (
  SELECT src, src FROM edges
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
comp AS (SELECT node, min(label) AS label FROM reach GROUP BY node),
members AS (
  SELECT label, min(CASE WHEN node LIKE 'e:%' THEN substr(node, 3) END) AS cluster_id,
         count(*) FILTER (WHERE node LIKE 'e:%') AS emails, count(*) FILTER (WHERE node LIKE 'a:%') AS accounts
  FROM comp GROUP BY label)
SELECT substr(c.node, 3) AS email, m.cluster_id, CAST(m.emails AS BIGINT) AS emails, CAST(m.accounts AS BIGINT) AS accounts
FROM comp c JOIN members m ON m.label = c.label
WHERE c.node LIKE 'e:%'
"""

COPURCHASE_PRODUCT_CLUSTERS_SQL = r"""
WITH RECURSIVE
b AS (SELECT DISTINCT order_id, product_id FROM order_line),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS b FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3),
edges AS (SELECT a AS src, b AS dst FROM pairs UNION SELECT b, a FROM pairs),
reach(node, label) AS (
  SELECT src, src FROM edges
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
comp AS (SELECT node, min(label) AS label FROM reach GROUP BY node)
SELECT node AS product_id, label AS cluster_id, CAST(count(*) OVER (PARTITION BY label) AS BIGINT) AS cluster_size
FROM comp
"""
