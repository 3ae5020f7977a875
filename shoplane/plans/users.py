"""User jobs: apply registrations and deletions and write the new user table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import erasure
from shoplane.operators import users as ops
from shoplane.plans.catalog import write_tables
from shoplane.session import checkpoint, new_run_dir
from shoplane.sources.documents import write_table
from shoplane.sources.tables import ShopTables


def run_account_requests(t: ShopTables, job: str, actions: tuple[str, ...] | None = None) -> DataFrame:
    """Apply the (filtered) account requests, write verdicts and users; return the verdicts."""
    spark = t.spark
    requests = t.account_request
    if actions is not None:
        requests = requests.filter(F.col("action").isin(*actions))
    result = ops.process_account_requests(requests, t.shop_user)
    root = new_run_dir(spark, job)
    write_table(result["verdicts"], f"{root}/account_verdicts.parquet")
    write_tables(spark, job, {"shop_user": result["users"]}, root)
    return spark.read.parquet(f"{root}/account_verdicts.parquet")


def register_users(spark: SparkSession, base: str) -> DataFrame:
    verdicts = run_account_requests(ShopTables(spark, base), "register_users", tuple(ops.REGISTER_ACTIONS))
    return verdicts.select("seq", "role", "email", "accepted", "error", "user_id")


def delete_users(spark: SparkSession, base: str) -> DataFrame:
    verdicts = run_account_requests(ShopTables(spark, base), "delete_users", (ops.DELETE_ACTION,))
    return verdicts.select("seq", "email", "accepted", "error", "user_id")


def account_request_processing(spark: SparkSession, base: str) -> DataFrame:
    verdicts = run_account_requests(ShopTables(spark, base), "account_request_processing")
    return verdicts.select("seq", "action", "email", "accepted", "error", "user_id")


def erase_deleted_users(spark: SparkSession, base: str, key: str | None = None, root: str | None = None) -> DataFrame:
    """Write orders and request logs without the personal data of people who are no longer users; return the orders.

    ``key`` is the secret that pseudonyms are made with; keep it to get the same ones in a later run.
    """
    t = ShopTables(spark, base)
    users = checkpoint(ops.process_account_requests(t.account_request, t.shop_user)["users"].select("email"))
    people = erasure.Pseudonyms(users, key or secrets.token_hex(32))
    root = root or new_run_dir(spark, "erase_deleted_users")
    write_table(people.apply(t.shop_order, "user_email"), f"{root}/shop_order.parquet")
    write_table(people.apply(t.order_request, "user_email").drop("erased"), f"{root}/order_request.parquet")
    write_table(erasure.erase_requests(t.account_request, people), f"{root}/account_request.parquet")
    orders = spark.read.parquet(f"{root}/shop_order.parquet")
    return orders.select("order_id", "user_email", "erased", "price", "status", "created_at")
