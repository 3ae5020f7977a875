"""A plain sequential simulation of the order lifecycle rules, used as the brute-force check."""

from __future__ import annotations

import re
from decimal import Decimal

_INT = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")
_ACCOUNT = re.compile(r"(0x)?[0-9a-fA-F]{40}")


def _key(account):
    if account is None:
        return None
    a = account.lower()
    return a[2:] if a.startswith("0x") else a


def _order_id(text):
    if text is None:
        return None
    m = _INT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def simulate(events, orders, as_given=False):
    """events: iterable of (seq, kind, order_id, account, balance); orders: {id: dict}. Returns verdicts, state.

    Requests are taken in seq order, or ``as_given``; one below the highest seq judged for its order is late.
    """
    state = {oid: dict(o) for oid, o in orders.items()}
    verdicts, highest = {}, {}
    for seq, kind, oid_text, account, balance in events if as_given else sorted(set(events), key=lambda e: e[0]):
        if seq in verdicts:
            continue
        oid = _order_id(oid_text)
        err = None
        if oid_text is None:
            err = "Missing order id."
        elif oid is None or oid <= 0 or oid not in state:
            err = "Invalid order id."
        elif seq < highest.get(oid, 0):
            err = "Late event."
        else:
            highest[oid] = seq
            st = state[oid]
            from_customer = account is not None and _key(account) == _key(st["customer_account"])
            if kind == "pay":
                if balance is None or Decimal(str(balance)) < Decimal(repr(st["price"])):
                    err = "Insufficient funds."
                elif not from_customer:
                    err = "Invalid customer account."
                elif st["paid"]:
                    err = "Transfer already complete."
                else:
                    st["paid"] = True
            elif kind == "pickup":
                if st["status"] != "CREATED":
                    err = "Invalid order id."
                elif account is None or account == "":
                    err = "Missing address."
                elif not _ACCOUNT.fullmatch(account):
                    err = "Invalid address."
                elif not st["paid"]:
                    err = "Transfer not complete."
                else:
                    st["status"] = "PENDING"
                    st["courier_account"] = "0x" + _key(account)
            elif kind == "deliver":
                if st["status"] != "PENDING":
                    err = "Invalid order id."
                elif not from_customer:
                    err = "Invalid customer account."
                else:
                    st["status"] = "COMPLETE"
        verdicts[seq] = (kind, oid_text, err is None, err)
    return verdicts, state
