"""Order lifecycle: judge pay, pickup and deliver requests and bring orders up to date.

An order moves CREATED/unpaid -> CREATED/paid -> PENDING -> COMPLETE and never
back, so the whole request log can be judged without a per-event loop.  Per
order we find, with grouped minimums:

* ``P`` - the first payment that passes the funds and customer checks,
* ``K`` - the first pickup with a valid courier address after ``P``,
* ``D`` - the first delivery confirmed by the customer after ``K``,

where a step already recorded in ``shop_order`` counts as earlier than every
request.  Each request's verdict follows from comparing its ``seq`` with these
three.  Grouped minimums are partially aggregated map-side, so an order with a
huge number of requests does not land on one task; requests with missing or
malformed ids are judged apart, so they never share one join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.parsing import account_key, is_account, normal_account, parse_integer
from shoplane.functions.time import MICROS_PER_HOUR, micros_between
from shoplane.session import checkpoint

MISSING_ID = "Missing order id."
INVALID_ID = "Invalid order id."
NO_FUNDS = "Insufficient funds."
NOT_CUSTOMER = "Invalid customer account."
ALREADY_PAID = "Transfer already complete."
MISSING_ADDRESS = "Missing address."
INVALID_ADDRESS = "Invalid address."
NOT_PAID = "Transfer not complete."
UNKNOWN_KIND = "Invalid request kind."

VERDICT_COLUMNS = ["seq", "kind", "order_id", "accepted", "error"]


def distinct_events(order_event: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """One row per seq (re-deliveries are identical copies), optionally of some kinds only."""
    events = order_event
    if kinds is not None:
        events = events.filter(F.col("kind").isin(*kinds))
    # Re-delivered requests are identical rows: whole-row distinct drops them with a hash aggregate.
    return events.distinct().withColumn("_oid", parse_integer("order_id"))


def order_state(shop_order: DataFrame, *more: str) -> DataFrame:
    """What the rules ask of an order, and ``more`` of its columns."""
    return shop_order.select(
        F.col("order_id").alias("_order"),
        F.col("price").alias("_price"),
        account_key("customer_account").alias("_customer"),
        F.col("paid").alias("_paid"),
        F.col("status").alias("_status"),
        *more,
    )


def request_checks() -> list[Column]:
    """What the rules ask of a request that is joined to ``order_state``, whatever came before it."""
    return [
        (F.col("balance").isNotNull() & (F.col("balance").cast("double") >= F.col("_price"))).alias("_funds_ok"),
        F.coalesce(account_key("account") == F.col("_customer"), F.lit(False)).alias("_from_customer"),
        (F.col("account").isNotNull() & (F.col("account") != "")).alias("_address_given"),
        is_account("account").alias("_address_ok"),
    ]


def may_pay() -> Column:
    return (F.col("kind") == "pay") & F.col("_funds_ok") & F.col("_from_customer") & ~F.col("_paid")


def may_pick_up() -> Column:
    """Whether a pickup is good once the order is paid."""
    return (F.col("kind") == "pickup") & F.col("_address_ok") & (F.col("_status") == "CREATED")


def may_deliver() -> Column:
    """Whether a delivery is good once the order is picked up."""
    return (F.col("kind") == "deliver") & F.col("_from_customer") & (F.col("_status") != "COMPLETE")


def request_error(paid: Column, picked: Column, delivered: Column) -> Column:
    """The first rule that a request breaks; the arguments say which steps requests before it have taken."""
    paid_before = F.col("_paid") | paid
    created_at = (F.col("_status") == "CREATED") & ~picked
    pending_at = ((F.col("_status") == "PENDING") | picked) & ~delivered & (F.col("_status") != "COMPLETE")
    pay_error = (
        F.when(~F.col("_funds_ok"), F.lit(NO_FUNDS))
        .when(~F.col("_from_customer"), F.lit(NOT_CUSTOMER))
        .when(paid_before, F.lit(ALREADY_PAID))
    )
    pickup_error = (
        F.when(~created_at, F.lit(INVALID_ID))
        .when(~F.col("_address_given"), F.lit(MISSING_ADDRESS))
        .when(~F.col("_address_ok"), F.lit(INVALID_ADDRESS))
        .when(~paid_before, F.lit(NOT_PAID))
    )
    deliver_error = F.when(~pending_at, F.lit(INVALID_ID)).when(~F.col("_from_customer"), F.lit(NOT_CUSTOMER))
    return (
        F.when(F.col("_order").isNull(), F.lit(INVALID_ID))
        .when(F.col("kind") == "pay", pay_error)
        .when(F.col("kind") == "pickup", pickup_error)
        .when(F.col("kind") == "deliver", deliver_error)
        .otherwise(F.lit(UNKNOWN_KIND))
    )


def _min_seq_with(cond: Column, name: str) -> list[Column]:
    seq = F.when(cond, F.col("seq"))
    return [
        F.min(seq).alias(name),
        F.min_by(F.when(cond, F.struct("ts", "account")), seq).alias(f"{name}_event"),
    ]


def lifecycle_steps(events: DataFrame, shop_order: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join requests with valid ids to their orders and find each order's accepted steps.

    Returns the joined requests (one row per request naming a positive id) and
    one row per order that has requests: ``_order``, ``P``, ``K``, ``D`` and the
    accepted events' ``ts`` and ``account``.
    """
    keyed = events.filter(F.col("_oid").isNotNull() & (F.col("_oid") > 0))
    joined = keyed.join(order_state(shop_order), F.col("_oid") == F.col("_order"), "left")
    # Every step below reads these rows; materialise them once instead of re-running the scan,
    # de-duplication and join in each branch.
    joined = checkpoint(
        joined.select(
            "seq",
            "ts",
            "kind",
            "order_id",
            "account",
            "_oid",
            "_order",
            "_paid",
            "_status",
            *request_checks(),
        )
    )
    known = joined.filter(F.col("_order").isNotNull())

    pays = known.groupBy("_order").agg(*_min_seq_with(may_pay(), "P"))
    pickups = (
        known.filter(may_pick_up())
        .join(pays.select("_order", "P"), "_order", "left")
        .filter(F.col("_paid") | (F.col("seq") > F.col("P")))
        .groupBy("_order")
        .agg(*_min_seq_with(F.lit(True), "K"))
    )
    deliveries = (
        known.filter(may_deliver())
        .join(pickups.select("_order", "K"), "_order", "left")
        .filter((F.col("_status") == "PENDING") | (F.col("seq") > F.col("K")))
        .groupBy("_order")
        .agg(*_min_seq_with(F.lit(True), "D"))
    )
    steps = pays.join(pickups, "_order", "left").join(deliveries, "_order", "left")
    return joined, steps


def _verdict(error: Column) -> list[Column]:
    return [error.isNull().alias("accepted"), error.alias("error")]


def judge_events(
    events: DataFrame,
    shop_order: DataFrame,
    prepared: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """One verdict per request: seq, kind, order_id as sent, accepted, error.

    ``prepared`` is the result of ``lifecycle_steps`` when the caller already has it.
    """
    joined, steps = prepared or lifecycle_steps(events, shop_order)
    taken = [F.col(step).isNotNull() & (F.col(step) < F.col("seq")) for step in ("P", "K", "D")]
    judged = joined.join(steps.select("_order", "P", "K", "D"), "_order", "left").select(
        "seq", "kind", "order_id", *_verdict(request_error(*taken))
    )
    malformed = events.filter(F.col("_oid").isNull() | (F.col("_oid") <= 0)).select(
        "seq",
        "kind",
        "order_id",
        *_verdict(F.when(F.col("order_id").isNull(), F.lit(MISSING_ID)).otherwise(F.lit(INVALID_ID))),
    )
    return judged.unionByName(malformed)


def replay_orders(
    events: DataFrame, shop_order: DataFrame, prepared: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """``shop_order`` after every accepted request: new paid flag, status and courier."""
    _, steps = prepared or lifecycle_steps(events, shop_order)
    changes = steps.filter(F.col("P").isNotNull() | F.col("K").isNotNull() | F.col("D").isNotNull()).select(
        F.col("_order").alias("order_id"),
        F.col("P").isNotNull().alias("_new_paid"),
        F.col("K").isNotNull().alias("_picked"),
        F.col("D").isNotNull().alias("_delivered"),
        normal_account(F.col("K_event.account")).alias("_courier"),
    )
    return (
        shop_order.join(changes, "order_id", "left")
        .select(
            "order_id",
            "price",
            F.when(F.col("_delivered"), F.lit("COMPLETE"))
            .when(F.col("_picked"), F.lit("PENDING"))
            .otherwise(F.col("status"))
            .alias("status"),
            "created_at",
            "user_email",
            "customer_account",
            (F.col("paid") | F.coalesce(F.col("_new_paid"), F.lit(False))).alias("paid"),
            F.when(F.col("_picked"), F.col("_courier")).otherwise(F.col("courier_account")).alias("courier_account"),
        )
    )


def fulfilment_times(events: DataFrame, shop_order: DataFrame) -> DataFrame:
    """Per order with an accepted request: when it was paid, picked up and delivered."""
    _, steps = lifecycle_steps(events, shop_order)
    paid_at = F.col("P_event.ts")
    delivered_at = F.col("D_event.ts")
    return steps.filter(F.col("P").isNotNull() | F.col("K").isNotNull() | F.col("D").isNotNull()).select(
        F.col("_order").alias("order_id"),
        paid_at.alias("paid_at"),
        F.col("K_event.ts").alias("picked_up_at"),
        delivered_at.alias("delivered_at"),
        (micros_between(paid_at, delivered_at) / F.lit(float(MICROS_PER_HOUR))).alias("hours_to_deliver"),
    )


def courier_pickup_latency(events: DataFrame, shop_order: DataFrame) -> DataFrame:
    """Per courier: pickups accepted in the log after a payment accepted in the log, and the hours between them."""
    _, steps = lifecycle_steps(events, shop_order)
    hours = micros_between(F.col("P_event.ts"), F.col("K_event.ts")) / F.lit(float(MICROS_PER_HOUR))
    picked = steps.filter(F.col("P").isNotNull() & F.col("K").isNotNull()).select(
        normal_account(F.col("K_event.account")).alias("courier_account"), hours.alias("_hours")
    )
    return picked.groupBy("courier_account").agg(
        F.count(F.lit(1)).cast("bigint").alias("pickups"),
        F.avg("_hours").cast("double").alias("avg_hours"),
        F.max("_hours").cast("double").alias("max_hours"),
    )


def event_verdict_summary(verdicts: DataFrame) -> DataFrame:
    """Requests per kind and verdict (null error means accepted)."""
    return verdicts.groupBy("kind", "error").agg(F.count_distinct("seq").cast("bigint").alias("events"))


def foreign_account_attempts(events: DataFrame, shop_order: DataFrame) -> DataFrame:
    """Valid accounts that paid for or confirmed orders of another customer."""
    orders = shop_order.select(F.col("order_id").alias("_oid"), account_key("customer_account").alias("_customer"))
    tries = (
        events.filter(F.col("kind").isin("pay", "deliver") & F.col("_oid").isNotNull() & is_account("account"))
        .join(orders, "_oid")
        .filter(account_key("account") != F.col("_customer"))
    )
    return tries.groupBy(normal_account("account").alias("account")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_distinct("_oid").cast("bigint").alias("orders"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def order_status_changes(shop_order: DataFrame, replayed: DataFrame) -> DataFrame:
    """Orders whose status, paid flag or courier the request log changes."""
    old = shop_order.select(
        "order_id",
        F.col("status").alias("old_status"),
        F.col("paid").alias("old_paid"),
        F.col("courier_account").alias("old_courier"),
    )
    new = replayed.select(
        "order_id",
        F.col("status").alias("new_status"),
        F.col("paid").alias("new_paid"),
        F.col("courier_account").alias("new_courier_account"),
    )
    return (
        old.join(new, "order_id")
        .filter(
            (F.col("old_status") != F.col("new_status"))
            | (F.col("old_paid") != F.col("new_paid"))
            | ~F.col("old_courier").eqNullSafe(F.col("new_courier_account"))
        )
        .select("order_id", "old_status", "new_status", "old_paid", "new_paid", "new_courier_account")
    )


# Expected-result SQL (DuckDB) for the lifecycle queries; {kinds} restricts the request kinds used.
STEPS_SQL = r"""
e AS (SELECT * FROM order_event WHERE kind IN ({kinds})
      QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
p AS (SELECT e.*, TRY_CAST(NULLIF(regexp_extract(e.order_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS oid
      FROM e),
j AS (SELECT p.*, o.order_id AS known, o.price AS o_price, o.paid AS o_paid, o.status AS o_status,
             regexp_replace(lower(o.customer_account), '^0x', '') AS cust,
             regexp_replace(lower(p.account), '^0x', '') AS acct,
             coalesce(regexp_full_match(p.account, '(0x)?[0-9a-fA-F]{{40}}'), false) AS addr_ok
      FROM p LEFT JOIN shop_order o ON o.order_id = p.oid AND p.oid > 0),
f AS (SELECT j.*, coalesce(balance IS NOT NULL AND CAST(balance AS DOUBLE) >= o_price, false) AS funds_ok,
             coalesce(acct = cust, false) AS from_customer
      FROM j),
pp AS (SELECT known, min(seq) AS P, arg_min(ts, seq) AS p_ts FROM f
       WHERE kind = 'pay' AND funds_ok AND from_customer AND NOT o_paid GROUP BY known),
kk AS (SELECT f.known, min(f.seq) AS K, arg_min(f.ts, f.seq) AS k_ts, arg_min(f.acct, f.seq) AS k_acct
       FROM f LEFT JOIN pp ON pp.known = f.known
       WHERE f.kind = 'pickup' AND f.addr_ok AND f.o_status = 'CREATED' AND (f.o_paid OR f.seq > pp.P)
       GROUP BY f.known),
dd AS (SELECT f.known, min(f.seq) AS D, arg_min(f.ts, f.seq) AS d_ts
       FROM f LEFT JOIN kk ON kk.known = f.known
       WHERE f.kind = 'deliver' AND f.from_customer AND f.o_status <> 'COMPLETE'
         AND (f.o_status = 'PENDING' OR f.seq > kk.K)
       GROUP BY f.known),
steps AS (SELECT o.order_id AS known, pp.P, pp.p_ts, kk.K, kk.k_ts, kk.k_acct, dd.D, dd.d_ts
          FROM shop_order o LEFT JOIN pp ON pp.known = o.order_id LEFT JOIN kk ON kk.known = o.order_id
          LEFT JOIN dd ON dd.known = o.order_id
          WHERE pp.P IS NOT NULL OR kk.K IS NOT NULL OR dd.D IS NOT NULL)
"""

_VERDICTS_SQL = "WITH " + STEPS_SQL + r""",
x AS (SELECT f.*, s.P, s.K, s.D FROM f LEFT JOIN steps s ON s.known = f.known)
SELECT seq, kind, order_id, error IS NULL AS accepted, error FROM (
  SELECT seq, kind, order_id,
    CASE WHEN order_id IS NULL THEN 'Missing order id.'
         WHEN oid IS NULL OR oid <= 0 OR known IS NULL THEN 'Invalid order id.'
         WHEN kind = 'pay' THEN CASE
              WHEN NOT funds_ok THEN 'Insufficient funds.'
              WHEN NOT from_customer THEN 'Invalid customer account.'
              WHEN o_paid OR (P IS NOT NULL AND P < seq) THEN 'Transfer already complete.' END
         WHEN kind = 'pickup' THEN CASE
              WHEN NOT (o_status = 'CREATED' AND (K IS NULL OR seq <= K)) THEN 'Invalid order id.'
              WHEN account IS NULL OR account = '' THEN 'Missing address.'
              WHEN NOT addr_ok THEN 'Invalid address.'
              WHEN NOT (o_paid OR (P IS NOT NULL AND P < seq)) THEN 'Transfer not complete.' END
         WHEN kind = 'deliver' THEN CASE
              WHEN NOT ((o_status = 'PENDING' OR (K IS NOT NULL AND K < seq))
                        AND NOT (D IS NOT NULL AND D < seq) AND o_status <> 'COMPLETE') THEN 'Invalid order id.'
              WHEN NOT from_customer THEN 'Invalid customer account.' END
         ELSE 'Invalid request kind.' END AS error
  FROM x) v
"""

_REPLAY_SQL = "WITH " + STEPS_SQL + r"""
SELECT o.order_id, o.price,
       CASE WHEN s.D IS NOT NULL THEN 'COMPLETE' WHEN s.K IS NOT NULL THEN 'PENDING' ELSE o.status END AS status,
       o.created_at, o.user_email, o.customer_account,
       o.paid OR coalesce(s.P IS NOT NULL, false) AS paid,
       CASE WHEN s.K IS NOT NULL THEN '0x' || s.k_acct ELSE o.courier_account END AS courier_account
FROM shop_order o LEFT JOIN steps s ON s.known = o.order_id
"""

ALL_KINDS = "'pay', 'pickup', 'deliver'"

ORDER_EVENT_VERDICTS_SQL = _VERDICTS_SQL.format(kinds=ALL_KINDS)
APPLY_PAYMENTS_SQL = _VERDICTS_SQL.format(kinds="'pay'")
APPLY_PICKUPS_SQL = _VERDICTS_SQL.format(kinds="'pickup'")
APPLY_DELIVERIES_SQL = _VERDICTS_SQL.format(kinds="'deliver'")
ORDER_EVENT_REPLAY_SQL = _REPLAY_SQL.format(kinds=ALL_KINDS)

EVENT_VERDICT_SUMMARY_SQL = f"""
SELECT kind, error, CAST(count(DISTINCT seq) AS BIGINT) AS events FROM ({ORDER_EVENT_VERDICTS_SQL}) v GROUP BY 1, 2
"""

ORDER_FULFILMENT_TIMES_SQL = "WITH " + STEPS_SQL.format(kinds=ALL_KINDS) + r"""
SELECT known AS order_id, p_ts AS paid_at, k_ts AS picked_up_at, d_ts AS delivered_at,
       date_diff('microsecond', p_ts, d_ts) / 3600000000.0 AS hours_to_deliver
FROM steps
"""

ORDER_STATUS_CHANGES_SQL = f"""
WITH n AS ({ORDER_EVENT_REPLAY_SQL})
SELECT o.order_id, o.status AS old_status, n.status AS new_status, o.paid AS old_paid, n.paid AS new_paid,
       n.courier_account AS new_courier_account
FROM shop_order o JOIN n ON n.order_id = o.order_id
WHERE o.status <> n.status OR o.paid <> n.paid OR o.courier_account IS DISTINCT FROM n.courier_account
"""

FOREIGN_ACCOUNT_ATTEMPTS_SQL = r"""
WITH e AS (SELECT * FROM order_event WHERE kind IN ('pay', 'deliver')
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
t AS (SELECT e.*, TRY_CAST(NULLIF(regexp_extract(e.order_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS oid
      FROM e WHERE regexp_full_match(e.account, '(0x)?[0-9a-fA-F]{40}'))
SELECT '0x' || regexp_replace(lower(t.account), '^0x', '') AS account, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT t.oid) AS BIGINT) AS orders, min(t.ts) AS first_ts, max(t.ts) AS last_ts
FROM t JOIN shop_order o ON o.order_id = t.oid
WHERE regexp_replace(lower(t.account), '^0x', '') <> regexp_replace(lower(o.customer_account), '^0x', '')
GROUP BY 1
"""

COURIER_PICKUP_LATENCY_SQL = "WITH " + STEPS_SQL.format(kinds=ALL_KINDS) + r"""
SELECT '0x' || k_acct AS courier_account, CAST(count(*) AS BIGINT) AS pickups,
       avg(date_diff('microsecond', p_ts, k_ts) / 3600000000.0) AS avg_hours,
       max(date_diff('microsecond', p_ts, k_ts) / 3600000000.0) AS max_hours
FROM steps WHERE P IS NOT NULL AND K IS NOT NULL
GROUP BY 1
"""
