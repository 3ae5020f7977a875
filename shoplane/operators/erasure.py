"""Erase people who are no longer users: pseudonyms in place of their emails, the same in every table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.parsing import fold

PREFIX = "erased-"


class Pseudonyms:
    """Pseudonyms made with a secret key, for everyone whose email no user has, ignoring case.

    Without the key a pseudonym can't be worked out from an email.  The key is
    read from a one-row table, as literals would show in query plans and logs.
    """

    def __init__(self, shop_user: DataFrame, key: str) -> None:
        self.users = shop_user.select(fold("email").alias("_person")).distinct().withColumn("_is_user", F.lit(True))
        self.key = shop_user.sparkSession.createDataFrame([(key,)], "key string")

    def _of(self, person: Column) -> Column:
        # Hashed twice, each time after the key, so that a hash can't be carried on to that of a longer email.
        inner = F.sha2(F.concat(self.key.select("key").scalar(), F.lit("/"), person).cast("binary"), 256)
        return F.concat(F.lit(PREFIX), F.sha2(F.concat(self.key.select("key").scalar(), inner).cast("binary"), 256))

    def apply(self, rows: DataFrame, email: str) -> DataFrame:
        """Replace the emails of erased people and add ``erased``; a null email stays and is nobody's."""
        marked = rows.withColumn("_person", fold(email)).join(self.users, "_person", "left")
        erased = F.col("_person").isNotNull() & F.col("_is_user").isNull()
        return (
            marked.withColumn("erased", erased)
            .withColumn(email, F.when(F.col("erased"), self._of(F.col("_person"))).otherwise(F.col(email)))
            .drop("_person", "_is_user")
        )


def erase_requests(account_request: DataFrame, pseudonyms: Pseudonyms) -> DataFrame:
    """Account requests without anyone's password and without the names of erased people."""
    found = pseudonyms.apply(account_request, "email")
    named = {c: F.when(~F.col("erased"), F.col(c)) for c in ("forename", "surname")}
    return found.withColumns(named | {"password": F.lit(None).cast("string")}).drop("erased")
