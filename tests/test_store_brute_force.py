"""Store reports and projections against plain Python over the small and
odd tables."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from clickflow.plans import store, totals

from test_contract_brute_force import doc_id, is_int

DECLARED = {"_id", "time_stamp", "ip", "user_agent", "resolution", "user_id_db", "device_id",
            "api_version", "store_id", "local_time", "show_recommendation", "current_url",
            "referrer_url", "email_address", "recommendation", "utm_source", "utm_medium",
            "collection", "product_id", "option", "cart_products"}


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _objects(tables):
    con = duckdb.connect()
    out = []
    for (d,) in con.execute(f"select doc from '{tables}/event_docs.parquet' where coll = 'summary'").fetchall():
        try:
            o = json.loads(d)
        except ValueError:
            continue
        if isinstance(o, dict):
            out.append((d, o))
    return out


def _secs(o):
    t = o.get("time_stamp")
    return t if is_int(t, 64) and t > 0 else None


def _day(secs):
    """UTC day number since 1970-01-01 (days can lie beyond year 9999)."""
    return secs // 86400


def _text(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _kind(v, raw):
    if isinstance(v, dict):
        return "objectId" if list(v) == ["$oid"] else "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "integer" if isinstance(v, int) else "number"


def test_field_type_profile(spark, tables):
    want = Counter()
    for _d, o in _objects(tables):
        for k, v in o.items():
            want[(k, _kind(v, None))] += 1
    got = {(r.field, r.type): r.documents for r in store.field_type_profile(spark, tables).collect()}
    assert got == dict(want)


def test_undeclared_field_report(spark, tables):
    docs, days = Counter(), defaultdict(list)
    for _d, o in _objects(tables):
        for k in o:
            if k not in DECLARED:
                docs[k] += 1
                if _secs(o) is not None:
                    days[k].append(_day(_secs(o)))
    want = {k: (n, min(days[k], default=None), max(days[k], default=None)) for k, n in docs.items()}
    report = store.undeclared_field_report(spark, tables).select(
        "field", "documents", F.unix_date("first_day").alias("first_day"), F.unix_date("last_day").alias("last_day"))
    got = {r.field: (r.documents, r.first_day, r.last_day) for r in report.collect()}
    assert got == want


def test_event_type_daily_counts(spark, tables):
    events, devices = Counter(), defaultdict(set)
    for _d, o in _objects(tables):
        s = _secs(o)
        if s is None:
            continue
        c = o.get("collection")
        key = (_day(s), None if c is None else _text(c))
        events[key] += 1
        if isinstance(o.get("device_id"), str):
            devices[key].add(o["device_id"])
    report = store.event_type_daily_counts(spark, tables).withColumn("day", F.unix_date("day"))
    got = {(r.day, r.collection): (r.events, r.devices) for r in report.collect()}
    assert got == {k: (n, len(devices[k])) for k, n in events.items()}


def test_device_activity(spark, tables):
    acc = {}
    for _d, o in _objects(tables):
        dev = o.get("device_id")
        if not isinstance(dev, str):
            continue
        a = acc.setdefault(dev, {"events": 0, "types": set(), "checkouts": 0, "ts": []})
        a["events"] += 1
        if o.get("collection") is not None:
            a["types"].add(_text(o["collection"]))
        a["checkouts"] += o.get("collection") == "checkout_success"
        if _secs(o) is not None:
            a["ts"].append(_secs(o))
    report = store.device_activity(spark, tables).select(
        "device_id", "events", "event_types", "checkouts",
        F.expr("unix_micros(first_seen) div 1000000").alias("first"), F.expr("unix_micros(last_seen) div 1000000").alias("last"))
    got = {r.device_id: (r.events, r.event_types, r.checkouts, r.first, r.last) for r in report.collect()}
    assert got == {d: (a["events"], len(a["types"]), a["checkouts"], min(a["ts"], default=None),
                       max(a["ts"], default=None)) for d, a in acc.items()}


def test_store_currency_mix(spark, tables):
    want = Counter()
    for _d, o in _objects(tables):
        if o.get("collection") != "checkout_success" or _secs(o) is None:
            continue
        cart = o.get("cart_products")
        if not isinstance(cart, list):
            continue
        sid = o.get("store_id")
        for it in cart:
            if not isinstance(it, dict):
                continue
            cur, price = it.get("currency"), it.get("price")
            pattern = re.sub("[0-9]", "9", price) if isinstance(price, str) else None
            want[(None if sid is None else _text(sid), None if cur is None else _text(cur), pattern)] += 1
    got = {(r.store_id, r.currency, r.pattern): r.lines for r in store.store_currency_mix(spark, tables).collect()}
    assert got == dict(want)


def _project(o, fields, ids_everywhere):
    out = {}
    for k in fields:
        if k in o:
            v = o[k]
            if isinstance(v, dict) and list(v) == ["$oid"] and (ids_everywhere or k == "_id"):
                v = v["$oid"].lower()
            out[k] = v
    return out


def test_extract_and_replay(spark, tables):
    objs = [o for _d, o in _objects(tables)]
    ext = ["_id", "device_id", "time_stamp", "current_url", "referrer_url", "email_address",
           "collection", "product_id", "option"]
    rep = ["_id", "time_stamp", "current_url", "referrer_url", "collection", "cart_products"]
    key = lambda x: json.dumps(x, sort_keys=True)
    want_ext = sorted(key(_project(o, ext, False)) for o in objs)
    got_ext = sorted(key(json.loads(r.record)) for r in store.extract_events(spark, tables).collect())
    assert got_ext == want_ext
    want_rep = sorted(key(_project(o, rep, True)) for o in objs)
    got_rep = sorted(key(json.loads(r.message)) for r in store.replay_events(spark, tables).collect())
    assert got_rep == want_rep


def test_sample_record(spark, tables):
    cands = [(doc_id(o), d) for d, o in _objects(tables) if doc_id(o) is not None]
    got = [tuple(r) for r in store.sample_record(spark, tables).collect()]
    assert got == [min(cands)]


def test_approx_distinct_within_error(spark, tables):
    devices = defaultdict(set)
    for _d, o in _objects(tables):
        if o.get("collection") == "product_page_view":
            pid = o.get("product_id")
            devices[None if pid is None else _text(pid)]
            if isinstance(o.get("device_id"), str):
                devices[None if pid is None else _text(pid)].add(o["device_id"])
    got = {r.product_id: r.devices_est for r in store.approx_distinct_devices_per_product(spark, tables).collect()}
    assert set(got) == set(devices)
    for p, ds in devices.items():
        n = len(ds)
        assert abs(got[p] - n) <= (2 if n < 40 else 0.05 * n)


def _checkout_lines(tables):
    con = duckdb.connect()
    lines = []
    for (v,) in con.execute(f"select value from '{tables}/topic_messages.parquet'").fetchall():
        try:
            o = json.loads(bytes(v).decode("utf-8"))
        except (ValueError, TypeError):
            continue
        if not isinstance(o, dict) or not (is_int(o.get("time_stamp"), 64) and o["time_stamp"] > 0):
            continue
        if o.get("collection") != "checkout_success" or not isinstance(o.get("cart_products"), list):
            continue
        for it in o["cart_products"]:
            lines.append(it if isinstance(it, dict) else {})
    return lines


def test_approx_price_quantiles_rank_error(spark, tables):
    from decimal import Decimal, InvalidOperation

    tokens = ["MXN $", "Ft", "zł", "CLP", "SGD $", "AU $", "HKD $", "NZD $", "$", "£", "CAD $", "￥", "€"]
    prices = defaultdict(list)
    for it in _checkout_lines(tables):
        p = it.get("price")
        text = p if isinstance(p, str) else (json.dumps(p) if p is not None and not isinstance(p, (dict, list)) else None)
        if text is None:
            continue
        try:
            val = Decimal(re.sub(r"[^0-9.]", "", text))
        except InvalidOperation:
            continue
        if it.get("currency") in tokens:
            prices[it["currency"]].append(val)
    got = {r.currency: r for r in totals.approx_price_quantiles(spark, tables).collect()}
    assert set(got) == set(prices)
    for cur, vals in prices.items():
        vals.sort()
        n = len(vals)
        assert got[cur].lines == n
        for q, est in ((0.5, got[cur].p50), (0.9, got[cur].p90), (0.99, got[cur].p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_product_recommendations(spark, tables):
    weights = {"product_page_view": 1.0, "cart_add": 3.0, "checkout_success": 5.0}

    def pid(v):
        if isinstance(v, str):
            return v
        if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63:
            return str(v)
        return None

    interest, cooc, owned = defaultdict(float), Counter(), defaultdict(set)
    for _d, o in _objects(tables):
        dev, ev = o.get("device_id"), o.get("collection")
        if not isinstance(dev, str) or ev not in weights:
            continue
        if ev == "checkout_success":
            cart = o.get("cart_products")
            ids = sorted({pid(it.get("product_id")) for it in cart if isinstance(it, dict)} - {None}) \
                if isinstance(cart, list) else []
            for p in ids:
                interest[(dev, p)] += weights[ev]
                owned[dev].add(p)
            for i, a in enumerate(ids):
                for b in ids[i + 1:]:
                    cooc[(a, b)] += 1
                    cooc[(b, a)] += 1
        elif pid(o.get("product_id")) is not None:
            interest[(dev, pid(o["product_id"]))] += weights[ev]
    partners = defaultdict(list)
    for (a, b), c in cooc.items():
        partners[a].append((b, c))
    scores = defaultdict(float)
    for (dev, p), w in interest.items():
        for q, c in partners[p]:
            if q not in owned[dev]:
                scores[(dev, q)] += w * c
    per_dev = defaultdict(list)
    for (dev, q), sc in scores.items():
        per_dev[dev].append((-sc, q))
    want = {(dev, r + 1): q for dev, lst in per_dev.items() for r, (_s, q) in enumerate(sorted(lst)[:10])}
    got = {(r.device_id, r.rank): r.product_id for r in store.product_recommendations(spark, tables).collect()}
    assert got == want
