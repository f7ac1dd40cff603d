"""The event contract checks against a plain-Python statement of the rules,
over the small and the odd tables."""

from __future__ import annotations

import json
import os
import re

import duckdb
import pytest

from clickflow.plans import store

REQUIRED = ["_id", "time_stamp", "current_url", "collection"]
STRING_OR_NULL = ["ip", "user_agent", "resolution", "user_id_db", "device_id", "api_version",
                  "store_id", "local_time", "referrer_url", "email_address", "product_id"]


def is_int(v, bits):
    return isinstance(v, int) and not isinstance(v, bool) and -2 ** (bits - 1) <= v < 2 ** (bits - 1)


def is_text(v):
    return isinstance(v, str)


def is_oid(v):
    return (isinstance(v, dict) and set(v) == {"$oid"} and isinstance(v["$oid"], str)
            and re.fullmatch("[0-9a-fA-F]{24}", v["$oid"]) is not None)


def doc_id(o):
    if "_id" not in o or o["_id"] is None:
        return None
    v = o["_id"]
    if isinstance(v, str):
        return v
    if is_oid(v):
        return v["$oid"].lower()
    return json.dumps(v, separators=(",", ":"))


def v1(o):
    if not isinstance(o, dict):
        return [""]
    return [f for f in REQUIRED if f not in o]


def v2(o):
    rules = {
        "time_stamp": lambda v: is_int(v, 64),
        "current_url": is_text,
        "collection": is_text,
        "recommendation": lambda v: v is None or isinstance(v, bool),
        "show_recommendation": lambda v: v is None or isinstance(v, (str, bool)),
        "utm_source": lambda v: v is None or isinstance(v, (str, bool)),
        "utm_medium": lambda v: v is None or isinstance(v, (str, bool)),
        "_id": lambda v: isinstance(v, str) or is_oid(v),
    }
    for f in STRING_OR_NULL:
        rules[f] = lambda v: v is None or isinstance(v, str)
    return [f for f, ok in rules.items() if f in o and not ok(o[f])]


def _options(v, prefix):
    if v is None:
        return []
    if not isinstance(v, list):
        return [prefix]
    out = []
    for j, e in enumerate(v):
        at = f"{prefix}[{j}]"
        if not isinstance(e, dict):
            out.append(at)
            continue
        for k in ("option_label", "value_label"):
            if k in e and not (e[k] is None or isinstance(e[k], str)):
                out.append(f"{at}.{k}")
        for k in ("option_id", "value_id"):
            if k in e and not (e[k] is None or isinstance(e[k], str) or is_int(e[k], 32)):
                out.append(f"{at}.{k}")
    return out


def v3(o):
    out = _options(o["option"], "option") if "option" in o else []
    cart = o.get("cart_products")
    if isinstance(cart, list):
        for i, it in enumerate(cart):
            if isinstance(it, dict) and "option" in it:
                out += _options(it["option"], f"cart_products[{i}].option")
    return out


def v4(o):
    if "cart_products" not in o or o["cart_products"] is None:
        return []
    cart = o["cart_products"]
    if not isinstance(cart, list):
        return ["cart_products"]
    out = []
    for i, it in enumerate(cart):
        at = f"cart_products[{i}]"
        if not isinstance(it, dict):
            out.append(at)
            continue
        checks = {
            "product_id": lambda v: is_int(v, 32) or isinstance(v, str),
            "amount": lambda v: is_int(v, 32),
            "price": is_text,
            "currency": is_text,
        }
        out += [f"{at}.{k}" for k, ok in checks.items() if k not in it or not ok(it[k])]
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _expected(tables):
    con = duckdb.connect()
    docs = [d for (d,) in con.execute(
        f"select doc from '{tables}/event_docs.parquet' where coll = 'summary'").fetchall()]
    want = {r: set() for r in ("V1", "V2", "V3", "V4")}
    for d in docs:
        try:
            o = json.loads(d)
        except ValueError:
            o = None
        if not isinstance(o, dict):
            want["V1"].add((None, ""))
            continue
        i = doc_id(o)
        for rule, fn in (("V1", v1), ("V2", v2), ("V3", v3), ("V4", v4)):
            want[rule] |= {(i, p) for p in fn(o)}
    return want


def test_checks_match_plain_python(spark, tables):
    want = _expected(tables)
    for rule, job in (("V1", store.check_required_fields), ("V2", store.check_field_types),
                      ("V3", store.check_options), ("V4", store.check_cart_items)):
        got = {(r.doc_id, r.path) for r in job(spark, tables).collect()}
        assert got == want[rule], (rule, sorted(got ^ want[rule], key=str)[:5])


def test_validate_events_is_union(spark, tables):
    want = _expected(tables)
    got = {(r.doc_id, r.rule, r.path) for r in store.validate_events(spark, tables).collect()}
    assert got == {(i, rule, p) for rule, rows in want.items() for i, p in rows}
