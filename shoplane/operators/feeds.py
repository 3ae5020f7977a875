"""Catalog feed validation and loading.

Each line is judged by three rules, first failure wins: the field count, the
price, and the product name (new to the catalog and to the earlier passing
lines of its feed).  One failing line rejects its whole feed.

Loading many feeds in arrival order adds a dependency between feeds: a feed
fails if an earlier *accepted* feed loaded one of its names.  Instead of a
loop over feeds, undecided feeds are settled in rounds: a feed is accepted
once it is the earliest undecided feed for every one of its names and no
earlier accepted feed shares a name; it is rejected as soon as an earlier
accepted feed does.  Each round is two grouped joins over (feed, name) rows;
the number of rounds is the length of the longest chain of feeds that share
names, usually one or two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ids import max_id, number_rows
from shoplane.functions.parsing import fold, parse_price
from shoplane.session import checkpoint
from shoplane.sources.feeds import parse_feed_lines

WRONG_FIELD_COUNT = "Incorrect number of values on line {n}."
WRONG_PRICE = "Incorrect price on line {n}."
NAME_EXISTS = "Product {name} already exists."


def _line_message(template: str, n: Column) -> Column:
    before, after = template.split("{n}")
    return F.concat(F.lit(before), n.cast("string"), F.lit(after))


def _exists_message(name: Column) -> Column:
    before, after = NAME_EXISTS.split("{name}")
    return F.concat(F.lit(before), name, F.lit(after))


def validate_lines(feed_line: DataFrame, shop_product: DataFrame) -> DataFrame:
    """Every distinct feed line judged alone against the stored catalog and its own feed.

    Columns: feed_id, line_no, received_at, categories, name, price (rounded,
    null if rule 1 or 2 fails), rule (1, 2, 3 or null) and error.
    """
    parsed = parse_feed_lines(feed_line)
    catalog = shop_product.select(fold("name").alias("_key")).distinct().withColumn("_in_catalog", F.lit(True))
    parsed = parsed.withColumn("_price", parse_price("price")).withColumn("_key", fold("name"))
    # Lines without a name skip the catalog lookup, so they never share one join key.
    lines = (
        parsed.filter(F.col("_key").isNotNull())
        .join(catalog, "_key", "left")
        .unionByName(parsed.filter(F.col("_key").isNull()), allowMissingColumns=True)
    )
    shape_ok = F.col("n_fields") == 3
    price_ok = F.col("_price").isNotNull() & (F.col("_price") > 0)
    fresh = shape_ok & price_ok & F.col("_in_catalog").isNull()
    first_fresh = lines.filter(fresh).groupBy("feed_id", "_key").agg(F.min("line_no").alias("_first"))
    lines = lines.join(first_fresh, ["feed_id", "_key"], "left")
    rule = (
        F.when(~F.coalesce(shape_ok, F.lit(False)), F.lit(1))
        .when(~F.coalesce(price_ok, F.lit(False)), F.lit(2))
        .when(F.col("_in_catalog").isNotNull() | (F.col("_first") < F.col("line_no")), F.lit(3))
    )
    error = (
        F.when(rule == 1, _line_message(WRONG_FIELD_COUNT, F.col("line_no")))
        .when(rule == 2, _line_message(WRONG_PRICE, F.col("line_no")))
        .when(rule == 3, _exists_message(F.col("name")))
    )
    return lines.select(
        "feed_id",
        "line_no",
        "received_at",
        "categories",
        "name",
        F.when(rule.isNull() | (rule == 3), F.col("_price")).alias("price"),
        rule.alias("rule"),
        error.alias("error"),
    )


def feed_verdicts(validated: DataFrame) -> DataFrame:
    """Per feed: accepted when no line fails, else the first failing line and its message."""
    failing = F.when(F.col("error").isNotNull(), F.struct("line_no", "error", "rule"))
    return validated.groupBy("feed_id").agg(
        F.min(failing).alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("received_at").alias("received_at"),
    ).select(
        "feed_id",
        F.col("_first").isNull().alias("accepted"),
        F.col("_first.line_no").alias("line_no"),
        F.col("_first.error").alias("error"),
        F.coalesce(F.col("_first.rule"), F.lit(0)).cast("int").alias("rule"),
        "lines",
        "received_at",
    )


def feed_error_summary(verdicts: DataFrame) -> DataFrame:
    """Feeds and their lines per outcome: 0 accepted, else the rule of the first failing line."""
    return verdicts.groupBy("rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("feeds"), F.sum("lines").cast("bigint").alias("lines")
    )


def _feed_order(verdicts: DataFrame) -> DataFrame:
    """Dense arrival rank of every feed: by received_at, then feed_id."""
    return number_rows(verdicts.select("feed_id", "received_at"), ["received_at", "feed_id"], "feed_rank")


def settle_feeds(validated: DataFrame) -> DataFrame:
    """Decide which feeds load when they are applied one after another in arrival order.

    Returns one row per feed: feed_id, feed_rank, accepted, error (first
    failure against the catalog as the earlier feeds left it), received_at.
    """
    verdicts = feed_verdicts(validated)
    ranked = checkpoint(verdicts.join(_feed_order(verdicts), ["feed_id", "received_at"]))
    names = (
        validated.select("feed_id", fold("name").alias("_key"))
        .join(ranked.filter("accepted").select("feed_id", "feed_rank"), "feed_id")
        .dropDuplicates(["feed_id", "_key"])
    )
    # state: feed_rank -> decided (True accepted / False rejected / null undecided)
    state = ranked.filter("accepted").select("feed_rank", F.lit(None).cast("boolean").alias("decided"))
    while True:
        undecided_n = state.filter(F.col("decided").isNull()).count()
        if undecided_n == 0:
            break
        tagged = names.join(state, "feed_rank")
        per_name = tagged.groupBy("_key").agg(
            F.min(F.when(F.col("decided").isNull(), F.col("feed_rank"))).alias("_und"),
            F.min(F.when(F.col("decided"), F.col("feed_rank"))).alias("_acc"),
        )
        per_feed = (
            tagged.filter(F.col("decided").isNull())
            .join(per_name, "_key")
            .groupBy("feed_rank")
            .agg(
                F.max(F.coalesce(F.col("_acc") < F.col("feed_rank"), F.lit(False))).alias("_blocked"),
                F.min(F.col("_und") == F.col("feed_rank")).alias("_first"),
            )
        )
        state = checkpoint(
            state.join(per_feed, "feed_rank", "left").select(
                "feed_rank",
                F.when(F.col("decided").isNotNull(), F.col("decided"))
                .when(F.col("_blocked"), F.lit(False))
                .when(F.col("_first"), F.lit(True))
                .alias("decided"),
            )
        )
    accepted_names = names.join(state.filter("decided"), "feed_rank").select(
        "_key", F.col("feed_rank").alias("_by_rank")
    )
    earliest_loader = accepted_names.groupBy("_key").agg(F.min("_by_rank").alias("_loaded_by"))
    # A line whose name an earlier accepted feed loaded fails rule 3 once the feeds are chained.
    conflicts = (
        validated.filter(F.col("rule").isNull() | (F.col("rule") == 3))
        .withColumn("_key", fold("name"))
        .join(ranked.select("feed_id", "feed_rank"), "feed_id")
        .join(earliest_loader, "_key")
        .filter(F.col("_loaded_by") < F.col("feed_rank"))
        .groupBy("feed_id")
        .agg(F.min(F.struct("line_no", "name")).alias("_conflict"))
    )
    out = ranked.join(state.withColumnRenamed("decided", "_loaded"), "feed_rank", "left").join(conflicts, "feed_id", "left")
    static_first = F.when(~F.col("accepted"), F.struct("line_no", "error"))
    dynamic_first = F.when(
        F.col("_conflict").isNotNull(),
        F.struct(F.col("_conflict.line_no").alias("line_no"), _exists_message(F.col("_conflict.name")).alias("error")),
    )
    first = F.least(static_first, dynamic_first)
    loaded = F.coalesce(F.col("_loaded"), F.lit(False))
    return out.select(
        "feed_id",
        "feed_rank",
        "received_at",
        loaded.alias("accepted"),
        F.when(~loaded, first["error"]).alias("error"),
    )


def load_feeds(
    validated: DataFrame,
    settled: DataFrame,
    shop_product: DataFrame,
    shop_category: DataFrame,
    product_link: DataFrame,
) -> dict[str, DataFrame]:
    """New products, categories and links from the accepted feeds, with ids continuing from the stored maxima.

    Returns ``products`` (new rows, price decimal(18,2)), ``categories`` (new
    rows), ``links`` (new rows) and ``feeds`` (feed_id, accepted, error,
    first_product_id, last_product_id).
    """
    accepted = settled.filter("accepted").select("feed_id", "feed_rank")
    lines = validated.join(accepted, "feed_id").select("feed_id", "feed_rank", "line_no", "categories", "name", "price")
    products = checkpoint(number_rows(lines, ["feed_rank", "line_no"], "product_id", max_id(shop_product, "product_id")))

    pieces = products.select(
        "feed_rank", "line_no", "product_id", F.posexplode(F.split("categories", r"\|", -1)).alias("pos", "cat_name")
    ).withColumn("_key", fold("cat_name"))
    existing = shop_category.groupBy(fold("name").alias("_key")).agg(F.min("category_id").alias("_existing"))
    pieces = pieces.join(existing, "_key", "left")
    unseen = (
        pieces.filter(F.col("_existing").isNull())
        .groupBy("_key")
        .agg(F.min(F.struct("feed_rank", "line_no", "pos", "cat_name")).alias("_first"))
        .select("_key", "_first.feed_rank", "_first.line_no", "_first.pos", F.col("_first.cat_name").alias("name"))
    )
    new_categories = checkpoint(
        number_rows(unseen, ["feed_rank", "line_no", "pos"], "category_id", max_id(shop_category, "category_id"))
    )
    resolved = pieces.join(new_categories.select("_key", F.col("category_id").alias("_created")), "_key", "left")
    per_link = (
        resolved.select(
            "product_id", "feed_rank", "line_no", "pos", F.coalesce("_existing", "_created").alias("category_id")
        )
        .groupBy("product_id", "category_id")
        .agg(F.min(F.struct("feed_rank", "line_no", "pos")).alias("_at"))
        .select("product_id", "category_id", "_at.feed_rank", "_at.line_no", "_at.pos")
    )
    links = number_rows(per_link, ["feed_rank", "line_no", "pos"], "link_id", max_id(product_link, "link_id"))

    ranges = products.groupBy("feed_id").agg(
        F.min("product_id").alias("first_product_id"), F.max("product_id").alias("last_product_id")
    )
    feeds = settled.join(ranges, "feed_id", "left").select(
        "feed_id", "accepted", "error", "first_product_id", "last_product_id"
    )
    return {
        "products": products.select("product_id", "name", F.col("price").cast("decimal(18,2)").alias("price")),
        "categories": new_categories.select("category_id", "name"),
        "links": links.select("link_id", "product_id", "category_id"),
        "feeds": feeds,
    }


# Expected-result SQL for the per-line rules and per-feed verdicts, each feed judged alone (DuckDB).
VALIDATE_CATALOG_FEED_SQL = r"""
WITH l AS (SELECT * FROM feed_line QUALIFY row_number() OVER (PARTITION BY feed_id, line_no ORDER BY line_no) = 1),
p AS (
  SELECT feed_id, line_no, line,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS ok,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS raw
  FROM l),
f AS (
  SELECT feed_id, line_no,
         CASE WHEN NOT ok THEN NULL WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields,
         list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM p),
g AS (
  SELECT feed_id, line_no, n_fields,
         CASE WHEN n_fields >= 1 THEN fields[1] END AS categories,
         CASE WHEN n_fields >= 2 THEN fields[2] END AS name,
         CASE WHEN n_fields >= 3 THEN fields[3] END AS price_text,
         regexp_replace(CASE WHEN n_fields >= 3 THEN fields[3] END, '^\s+|\s+$', '', 'g') AS t
  FROM f),
h AS (
  SELECT g.*,
         CASE WHEN NOT regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
              WHEN contains(lower(t), 'e') THEN TRY_CAST(TRY_CAST(t AS DOUBLE) AS DECIMAL(18,2))
              ELSE TRY_CAST(t AS DECIMAL(18,2)) END AS price_value,
         lower(name) IN (SELECT lower(name) FROM shop_product) AS in_catalog
  FROM g),
i AS (
  SELECT h.*, coalesce(n_fields = 3, false) AS shape_ok, coalesce(price_value > 0, false) AS price_ok FROM h),
j AS (
  SELECT i.*, min(CASE WHEN shape_ok AND price_ok AND NOT in_catalog THEN line_no END)
                OVER (PARTITION BY feed_id, lower(name)) AS first_fresh
  FROM i)
SELECT feed_id, line_no, categories, name,
       CASE WHEN shape_ok AND price_ok THEN price_value END AS price,
       CASE WHEN NOT shape_ok THEN 'Incorrect number of values on line ' || line_no || '.'
            WHEN NOT price_ok THEN 'Incorrect price on line ' || line_no || '.'
            WHEN in_catalog OR first_fresh < line_no THEN 'Product ' || name || ' already exists.' END AS error
FROM j
"""

CATALOG_FEED_VERDICTS_SQL = f"""
WITH v AS ({VALIDATE_CATALOG_FEED_SQL})
SELECT feed_id, count(error) = 0 AS accepted,
       min(line_no) FILTER (WHERE error IS NOT NULL) AS line_no,
       arg_min(error, line_no) FILTER (WHERE error IS NOT NULL) AS error
FROM v GROUP BY feed_id
"""

FEED_ERROR_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_CATALOG_FEED_SQL}),
f AS (
  SELECT feed_id, count(*) AS lines, arg_min(error, line_no) FILTER (WHERE error IS NOT NULL) AS error FROM v GROUP BY feed_id)
SELECT CAST(CASE WHEN error IS NULL THEN 0 WHEN error LIKE 'Incorrect number%' THEN 1
                 WHEN error LIKE 'Incorrect price%' THEN 2 ELSE 3 END AS INTEGER) AS rule,
       CAST(count(*) AS BIGINT) AS feeds, CAST(sum(lines) AS BIGINT) AS lines
FROM f GROUP BY 1
"""
