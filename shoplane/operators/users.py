"""User records: registrations and deletions applied in arrival order.

Per email (ignoring case) a user is either present or absent.  A valid
registration is accepted only when the email is absent and leaves it present;
a deletion is accepted only when it is present and leaves it absent.  Either
way the state after an event is fixed by its kind, so an event's outcome
depends only on the previous relevant event of the same email, found with a
blocked per-key lag that stays balanced when one email has many requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ids import max_id, number_rows
from shoplane.functions.parsing import EMAIL_PATTERN, fold
from shoplane.functions.sequences import last_before_in_key, previous_in_key
from shoplane.session import checkpoint

REGISTER_ACTIONS = {"register_customer": "customer", "register_courier": "courier"}
DELETE_ACTION = "delete"
INVALID_EMAIL = "Invalid email."
INVALID_PASSWORD = "Invalid password."
EMAIL_TAKEN = "Email already exists."
UNKNOWN_USER = "Unknown user."
REQUIRED_FIELDS = ("forename", "surname", "email", "password")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def registration_error(max_email_length: int = 256) -> Column:
    """The first failing field rule of a registration, null when the fields are valid."""
    error = F.lit(None).cast("string")
    email_bad = (F.length("email") > max_email_length) | ~F.col("email").rlike(EMAIL_PATTERN)
    password_bad = (F.length("password") < 8) | (F.length("password") > 256)
    chain = F.when(_missing(REQUIRED_FIELDS[0]), F.lit(f"Field {REQUIRED_FIELDS[0]} is missing."))
    for field in REQUIRED_FIELDS[1:]:
        chain = chain.when(_missing(field), F.lit(f"Field {field} is missing."))
    chain = chain.when(email_bad, F.lit(INVALID_EMAIL)).when(password_bad, F.lit(INVALID_PASSWORD))
    return chain.otherwise(error)


def process_account_requests(account_request: DataFrame, shop_user: DataFrame) -> dict[str, DataFrame]:
    """Apply registrations and deletions in seq order to the user table.

    Returns ``verdicts`` (seq, action, role, email, accepted, error, user_id)
    and ``users`` (the user table afterwards, without passwords).
    """
    # Re-delivered requests are identical rows, so whole-row distinct removes them with a hash aggregate.
    requests = account_request.distinct()
    is_reg = F.col("action").isin(*REGISTER_ACTIONS)
    role = F.when(F.col("action") == "register_customer", "customer").when(
        F.col("action") == "register_courier", "courier"
    )
    requests = requests.withColumns(
        {
            "role": role,
            "_key": fold("email"),
            "_field_error": F.when(is_reg, registration_error()),
        }
    ).drop("password")  # checked above; never carried into checkpoints or outputs
    stored = shop_user.select(fold("email").alias("_key"), F.col("user_id").alias("_stored_id"))
    # Only valid registrations and deletes naming an email change state; each email is one group.
    relevant = (
        requests.filter((is_reg & F.col("_field_error").isNull()) | ((F.col("action") == DELETE_ACTION) & F.col("_key").isNotNull()))
        .join(stored, "_key", "left")
    )
    # Each email's requests are a two-state sequence; the previous relevant request decides the state.
    ordered = previous_in_key(relevant.withColumn("_is_reg", is_reg), "_key", "seq", "_is_reg", "_prev_is_reg")
    present_before = F.coalesce(F.col("_prev_is_reg"), F.col("_stored_id").isNotNull())
    judged = ordered.withColumn("_accepted", F.when(F.col("_is_reg"), ~present_before).otherwise(present_before))
    judged = checkpoint(judged)
    new_users = number_rows(
        judged.filter(F.col("_accepted") & F.col("_is_reg")).select("seq", "_key", "email", "forename", "surname", "role"),
        ["seq"],
        "user_id",
        max_id(shop_user, "user_id"),
    )
    registered_id = judged.join(new_users.select("seq", F.col("user_id").alias("_new_id")), "seq", "left")
    # The user a delete removes is the one the latest earlier accepted registration created, else the stored one.
    with_holder = last_before_in_key(registered_id, "_key", "seq", "_new_id", "_holder")
    with_ids = with_holder.withColumn(
        "_user_id",
        F.when(F.col("_accepted") & F.col("_is_reg"), F.col("_new_id")).when(
            F.col("_accepted"), F.coalesce(F.col("_holder"), F.col("_stored_id"))
        ),
    )
    outcome = with_ids.select(
        "seq",
        F.col("_accepted").alias("_state_accepted"),
        F.col("_user_id").alias("user_id"),
    )
    verdicts = requests.join(outcome, "seq", "left").select(
        "seq",
        "action",
        "role",
        "email",
        F.coalesce(F.col("_state_accepted"), F.lit(False)).alias("accepted"),
        F.when(F.col("_field_error").isNotNull(), F.col("_field_error"))
        .when(F.coalesce(F.col("_state_accepted"), F.lit(False)), F.lit(None).cast("string"))
        .when(is_reg, F.lit(EMAIL_TAKEN))
        .when(F.col("action") == DELETE_ACTION, F.lit(UNKNOWN_USER))
        .alias("error"),
        "user_id",
    )
    touched = with_ids.filter("_accepted").groupBy("_key").agg(F.max("seq").alias("_last_accepted"))
    kept_stored = shop_user.withColumn("_key", fold("email")).join(touched, "_key", "left_anti").drop("_key")
    # A registered user is still present when its registration is the email's last accepted request.
    kept_new = new_users.join(touched, "_key").filter(F.col("seq") == F.col("_last_accepted")).select(
        "user_id", "email", "forename", "surname", "role"
    )
    return {"verdicts": verdicts, "users": kept_stored.unionByName(kept_new)}


# Expected-result SQL (DuckDB); {actions} restricts the request actions used.
_ACCOUNT_SQL = r"""
WITH r AS (SELECT * FROM account_request WHERE action IN ({actions})
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
f AS (
  SELECT r.*, lower(email) AS k, action IN ('register_customer', 'register_courier') AS is_reg,
         CASE action WHEN 'register_customer' THEN 'customer' WHEN 'register_courier' THEN 'courier' END AS role,
         CASE WHEN action IN ('register_customer', 'register_courier') THEN CASE
              WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
              WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
              WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
              WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
              WHEN length(email) > 256
                OR NOT regexp_matches(email, '^[A-Za-z0-9](?:[._-]?[A-Za-z0-9])*@[A-Za-z0-9-]+(?:\.[A-Za-z]{{2,}})+$')
                THEN 'Invalid email.'
              WHEN length(password) < 8 OR length(password) > 256 THEN 'Invalid password.' END END AS field_error
  FROM r),
rel AS (
  SELECT f.seq, f.k, f.is_reg, u.user_id AS stored_id,
         coalesce(lag(f.is_reg) OVER (PARTITION BY f.k ORDER BY f.seq), u.user_id IS NOT NULL) AS present_before
  FROM f LEFT JOIN shop_user u ON lower(u.email) = f.k
  WHERE (f.is_reg AND f.field_error IS NULL) OR (f.action = 'delete' AND f.k IS NOT NULL)),
acc AS (SELECT rel.*, CASE WHEN is_reg THEN NOT present_before ELSE present_before END AS ok FROM rel),
new_ids AS (SELECT seq, (SELECT max(user_id) FROM shop_user) + row_number() OVER (ORDER BY seq) AS new_id
            FROM acc WHERE ok AND is_reg),
w AS (
  SELECT acc.*, n.new_id,
         last_value(CASE WHEN acc.ok AND acc.is_reg THEN n.new_id END IGNORE NULLS)
           OVER (PARTITION BY acc.k ORDER BY acc.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS holder
  FROM acc LEFT JOIN new_ids n ON n.seq = acc.seq),
v AS (
  SELECT f.seq, f.action, f.role, f.email, coalesce(w.ok, false) AS accepted,
         CASE WHEN f.field_error IS NOT NULL THEN f.field_error
              WHEN coalesce(w.ok, false) THEN NULL
              WHEN f.is_reg THEN 'Email already exists.'
              WHEN f.action = 'delete' THEN 'Unknown user.' END AS error,
         CASE WHEN w.ok AND f.is_reg THEN w.new_id WHEN w.ok THEN coalesce(w.holder, w.stored_id) END AS user_id
  FROM f LEFT JOIN w ON w.seq = f.seq)
SELECT {columns} FROM v
"""

REGISTER_USERS_SQL = _ACCOUNT_SQL.format(
    actions="'register_customer', 'register_courier'", columns="seq, role, email, accepted, error, user_id"
)
DELETE_USERS_SQL = _ACCOUNT_SQL.format(actions="'delete'", columns="seq, email, accepted, error, user_id")
ACCOUNT_REQUEST_PROCESSING_SQL = _ACCOUNT_SQL.format(
    actions="'register_customer', 'register_courier', 'delete'", columns="seq, action, email, accepted, error, user_id"
)
