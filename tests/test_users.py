"""Account requests against a sequential simulation, plus the registration rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from shoplane import schemas
from shoplane.operators import users as ops
from shoplane.plans import users

EMAIL = re.compile(r"^[A-Za-z0-9](?:[._-]?[A-Za-z0-9])*@[A-Za-z0-9-]+(?:\.[A-Za-z]{2,})+$")


def simulate(requests, stored, actions=None):
    present = {email.lower(): uid for uid, email in stored}
    next_id = max(uid for uid, _ in stored)
    out = {}
    for seq, action, forename, surname, email, password in sorted(set(requests)):
        if seq in out or (actions and action not in actions):
            continue
        if action == "delete":
            key = email.lower() if email is not None else None
            if key is not None and key in present:
                out[seq] = (action, email, True, None, present.pop(key))
            else:
                out[seq] = (action, email, False, "Unknown user.", None)
            continue
        err = None
        for name, value in (("forename", forename), ("surname", surname), ("email", email), ("password", password)):
            if value is None or value == "":
                err = f"Field {name} is missing."
                break
        if err is None and (len(email) > 256 or not EMAIL.search(email)):
            err = "Invalid email."
        if err is None and not 8 <= len(password) <= 256:
            err = "Invalid password."
        if err is None and email.lower() in present:
            err = "Email already exists."
        if err is None:
            next_id += 1
            present[email.lower()] = next_id
            out[seq] = (action, email, True, None, next_id)
        else:
            out[seq] = (action, email, False, err, None)
    return out, present


@pytest.fixture(scope="module")
def log(duck):
    requests = duck.execute("SELECT seq, action, forename, surname, email, password FROM account_request").fetchall()
    stored = duck.execute("SELECT user_id, email FROM shop_user").fetchall()
    return requests, stored


def test_processing_matches_simulation(spark, base, log):
    want, present = simulate(*log)
    got = {r.seq: (r.action, r.email, r.accepted, r.error, r.user_id) for r in users.account_request_processing(spark, base).collect()}
    assert got == want


def test_register_and_delete_alone_match_simulation(spark, base, log):
    want, _ = simulate(*log, actions={"register_customer", "register_courier"})
    got = {r.seq: (r.email, r.accepted, r.error, r.user_id) for r in users.register_users(spark, base).collect()}
    assert got == {k: v[1:] for k, v in want.items()}
    want, _ = simulate(*log, actions={"delete"})
    got = {r.seq: (r.email, r.accepted, r.error, r.user_id) for r in users.delete_users(spark, base).collect()}
    assert got == {k: v[1:] for k, v in want.items()}


def test_final_user_table(spark, log):
    requests, stored = log
    _, present = simulate(requests, stored)
    req_df = spark.createDataFrame(
        [(s, dt.datetime(2025, 1, 1), a, f, n, e, p) for s, a, f, n, e, p in requests], schemas.ACCOUNT_REQUEST
    )
    user_df = spark.createDataFrame([(u, e, "F", "S", "customer") for u, e in stored], schemas.SHOP_USER)
    result = ops.process_account_requests(req_df, user_df)
    assert {r.email.lower(): r.user_id for r in result["users"].collect()} == present
    assert "password" not in result["users"].columns


def test_registration_rules(spark):
    # Made-up registrations covering each rule.
    rows = [
        (1, "register_customer", "", "S", "a@b.com", "password1"),
        (2, "register_customer", " ", "", "a@b.com", "password1"),
        (3, "register_courier", " ", " ", None, "password1"),
        (4, "register_courier", " ", " ", " ", ""),
        (5, "register_courier", " ", " ", " ", "password1"),
        (6, "register_customer", "F", "S", "ab.com", "password1"),
        (7, "register_customer", "F", "S", "a@b.c", "password1"),
        (8, "register_customer", "F", "S", "a@b.", "password1"),
        (9, "register_customer", "F", "S", "a@b.com", "pass"),
        (10, "register_customer", "F", "S", "OWNER@shop.com", "password1"),
        (11, "register_courier", "F", "S", "new@shop.com", "password1"),
        (12, "register_customer", "F", "S", "NEW@shop.com", "password1"),
        (13, "delete", None, None, "new@SHOP.com", None),
        (14, "delete", None, None, "new@shop.com", None),
        (15, "register_customer", "F", "S", "New@shop.com", "password1"),
        (16, "delete", None, None, None, None),
        (17, "register_customer", "F", "S", "x" * 250 + "@shop.com", "password1"),
    ]
    reqs = spark.createDataFrame([(s, dt.datetime(2025, 1, 1), *r) for s, *r in rows], schemas.ACCOUNT_REQUEST)
    stored = spark.createDataFrame([(1, "owner@shop.com", "O", "W", "owner")], schemas.SHOP_USER)
    got = {r.seq: (r.error, r.user_id) for r in ops.process_account_requests(reqs, stored)["verdicts"].collect()}
    assert got == {
        1: ("Field forename is missing.", None),
        2: ("Field surname is missing.", None),
        3: ("Field email is missing.", None),
        4: ("Field password is missing.", None),
        5: ("Invalid email.", None),
        6: ("Invalid email.", None),
        7: ("Invalid email.", None),
        8: ("Invalid email.", None),
        9: ("Invalid password.", None),
        10: ("Email already exists.", None),
        11: (None, 2),
        12: ("Email already exists.", None),
        13: (None, 2),
        14: ("Unknown user.", None),
        15: (None, 3),
        16: ("Unknown user.", None),
        17: ("Invalid email.", None),
    }


@pytest.mark.parametrize(
    "name,sql",
    [
        ("register_users", ops.REGISTER_USERS_SQL),
        ("delete_users", ops.DELETE_USERS_SQL),
        ("account_request_processing", ops.ACCOUNT_REQUEST_PROCESSING_SQL),
    ],
)
def test_user_queries_match_expected_sql(spark, base, duck, name, sql):
    from conftest import assert_same_rows

    assert_same_rows(getattr(users, name)(spark, base), duck, sql)
