"""Account requests as a stream: keep each email's requests between micro-batches.

A valid registration leaves its email present and a deletion leaves it absent,
accepted or not, so the request before it decides on each: whether the email
was present, and under which id.  The state of the stream is, per email
(ignoring case), the requests made for it so far; a micro-batch takes up the
emails that its requests name, and reports those requests that are new.
Requests that change no email whatever came before are kept by ``seq``, so that
a repeat is known.

A new user's id is the largest stored one plus the request's ``seq``: unique,
above every stored id and the same however the stream is cut into batches.
Passwords are checked first and are in no state.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane import schemas
from shoplane.functions.ids import max_id
from shoplane.functions.parsing import fold
from shoplane.operators import users as ops
from shoplane.sources.attempts import write_once
from shoplane.sources.documents import write_table
from shoplane.sources.tables import read_table, table_path
from shoplane.streaming.common import batch_path, read_stream, run_dir, run_until_caught_up, write_batch

VERDICTS = "verdicts"
USER_CHANGES = "user_changes"


def requests_by_email(requests: DataFrame) -> DataFrame:
    """Streaming state: all requests so far per email, or per ``seq`` for a request that can change no email."""
    is_reg = F.col("action").isin(*ops.REGISTER_ACTIONS)
    # Within a stream ``arrived`` is the recorded start of the micro-batch, also if the batch is run again.
    checked = requests.withColumns({
        "arrived": F.current_timestamp(),
        "_registers": is_reg,
        "_field_error": F.when(is_reg, ops.registration_error()),
        "_email": fold("email"),
    })
    changes = (is_reg & F.col("_field_error").isNull()) | ((F.col("action") == ops.DELETE_ACTION) & F.col("_email").isNotNull())
    request = F.struct("arrived", "seq", "action", "email", "forename", "surname", "_registers", "_field_error")
    return (
        checked.withColumns({"_key": F.when(changes, F.col("_email")), "_other": F.when(~changes, F.col("seq"))})
        .groupBy("_key", "_other")
        .agg(F.collect_list(request).alias("requests"))
    )


def judge_in_turn(batch: DataFrame, stored: DataFrame, stored_max: Column) -> DataFrame:
    """Verdicts on the new requests, against the stored users' ``_email`` and ``_stored_id``."""
    newest = F.array_max(F.transform("requests", lambda r: r["arrived"]))
    emails = batch.withColumn("_newest", newest).join(stored, F.col("_key") == F.col("_email"), "left")
    deliveries = Window.partitionBy("_key", "_other", "seq").orderBy("arrived", "_stored_id")
    earlier = Window.partitionBy("_key", "_other").orderBy("arrived", "seq").rowsBetween(Window.unboundedPreceding, -1)
    requests = emails.select("_key", "_other", "_newest", "_stored_id", F.inline("requests")).withColumn("_delivery", F.row_number().over(deliveries))
    registers, deletes = F.col("_registers"), F.col("action") == ops.DELETE_ACTION
    present = F.coalesce(F.last("_registers").over(earlier), F.col("_stored_id").isNotNull())
    judged = requests.filter("_delivery = 1").withColumn("_present", present)
    error = (
        F.when(F.col("_field_error").isNotNull(), F.col("_field_error"))
        .when(registers & F.col("_present"), F.lit(ops.EMAIL_TAKEN))
        .when(deletes & ~F.col("_present"), F.lit(ops.UNKNOWN_USER))
    )
    judged = judged.withColumns({"error": error, "accepted": F.isnull(error) & F.col("_key").isNotNull()})
    new_id = F.when(F.col("accepted") & registers, F.col("seq") + stored_max)
    holder = F.coalesce(F.last(new_id, ignorenulls=True).over(earlier), F.col("_stored_id"))
    role = F.element_at(F.create_map(*[F.lit(x) for pair in ops.REGISTER_ACTIONS.items() for x in pair]), F.col("action"))
    return (
        judged.withColumn("user_id", F.when(F.col("accepted"), F.coalesce(new_id, holder)))
        .filter(F.col("arrived") == F.col("_newest"))
        .select("seq", "action", "email", "accepted", "error", "user_id", "forename", "surname", role.alias("role"))
    )


def account_request_stream(
    spark: SparkSession,
    base: str,
    run: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every account request available in the stream and write ``shop_user``; return one verdict per distinct seq."""
    root = run_dir(spark, "account_request_stream", run)
    requests = read_stream(spark, source or table_path(base, "account_request"), schemas.ACCOUNT_REQUEST, max_files_per_trigger)
    users = read_table(spark, base, "shop_user").select(fold("email").alias("_email"), F.col("user_id").alias("_stored_id"))
    stored = spark.read.schema("_email string, _stored_id long").parquet(write_once(spark, f"{root}/stored_users", users.write.parquet))
    stored_max = max_id(stored, "_stored_id")

    def save(batch: DataFrame, batch_id: int) -> None:
        # Written once and read again, as reading the micro-batch again would run its state operators again.
        verdicts = judge_in_turn(batch, stored, stored_max)
        write_batch(verdicts, root, VERDICTS, batch_id)
        written = spark.read.schema(verdicts.schema).parquet(batch_path(root, VERDICTS, batch_id))
        changes = written.filter("accepted").select("seq", "action", "user_id", "email", "forename", "surname", "role")
        write_batch(changes, root, USER_CHANGES, batch_id)

    run_until_caught_up(requests_by_email(requests), save, f"{root}/checkpoint", "update")
    # Each call adds a folder; the newest complete one holds the users as of now.
    write_table(current_users(spark, base, root), f"{root}/shop_user/written_at={time.time_ns()}")
    return (
        spark.read.schema("seq long, action string, email string, accepted boolean, error string, user_id long, batch_id long")
        .option("basePath", f"{root}/{VERDICTS}")
        .parquet(f"{root}/{VERDICTS}")
        .drop("batch_id")
    )


def current_users(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Stored users plus accepted registrations, minus accepted deletions, without passwords."""
    changes = (
        spark.read.schema(
            "seq long, action string, user_id long, email string, forename string, surname string, role string, batch_id long"
        )
        .option("basePath", f"{root}/{USER_CHANGES}")
        .parquet(f"{root}/{USER_CHANGES}")
    )
    removed = changes.filter(F.col("action") == ops.DELETE_ACTION).select("user_id")
    added = changes.filter(F.col("action") != ops.DELETE_ACTION).select("user_id", "email", "forename", "surname", "role")
    return read_table(spark, base, "shop_user").unionByName(added).join(removed, "user_id", "left_anti")
