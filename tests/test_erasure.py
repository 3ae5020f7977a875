"""People who are no longer users leave no email behind, and all figures stay the same."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from conftest import data_dir

from shoplane.operators import erasure
from shoplane.operators import users as user_ops
from shoplane.plans import users
from shoplane.sources.tables import ShopTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_people_leave_no_email(spark, scale):
    t = ShopTables(spark, data_dir(scale))
    root = os.path.join(tempfile.mkdtemp(prefix="erase-"), "run")
    found = users.erase_deleted_users(spark, t.base, "made-up key for the test", root)
    present = {r.email.lower() for r in user_ops.process_account_requests(t.account_request, t.shop_user)["users"].collect() if r.email}
    pseudonyms = defaultdict(set)
    stored = {r.order_id: r for r in t.shop_order.collect()}
    rows = found.collect()
    assert len(rows) == t.shop_order.count()
    for row in rows:
        old = stored[row.order_id]
        gone = old.user_email is not None and old.user_email.lower() not in present
        assert row.erased == gone and (row.price, row.status, row.created_at) == (old.price, old.status, old.created_at)
        if gone:
            pseudonyms[old.user_email.lower()].add(row.user_email)
        else:
            assert row.user_email == old.user_email
    requests = {r.seq: r.user_email for r in t.order_request.collect()}
    for row in spark.read.parquet(f"{root}/order_request.parquet").collect():
        if requests[row.seq] and requests[row.seq].lower() not in present:
            pseudonyms[requests[row.seq].lower()].add(row.user_email)
    accounts = spark.read.parquet(f"{root}/account_request.parquet").collect()
    assert all(r.password is None for r in accounts)
    assert all((r.forename, r.surname) == (None, None) for r in accounts if (r.email or "").startswith("erased-"))
    assert all("@" not in r.email for r in accounts if r.email and r.email.lower() not in present)
    names = [p for own in pseudonyms.values() for p in own]
    assert len(names) == len(pseudonyms) == len(set(names)) > 0 and not any("@" in p for p in names)


def test_pseudonyms_depend_on_the_key_which_plans_do_not_show(spark):
    t = ShopTables(spark, data_dir("sf0.001"))
    some = t.shop_user.filter("user_id % 2 = 0")
    erased = [erasure.Pseudonyms(some, key).apply(t.shop_order, "user_email").filter("erased") for key in ("key one", "key one", "other")]
    first, again, other = ({r.user_email for r in df.collect()} for df in erased)
    assert first == again and first and not first & other
    assert "key one" not in erased[0]._jdf.queryExecution().toString()
