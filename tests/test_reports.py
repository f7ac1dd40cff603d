"""Reports checked against brute-force Python over the smallest tables."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from clickflow.operators import recommend
from clickflow.plans import store, totals


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def _lines(path, coll="summary"):
    con = duckdb.connect()
    return [d for (c, d) in con.execute(f"select coll, doc from '{path}/event_docs.parquet'").fetchall()
            if c == coll]


def _objects(path):
    out = []
    for d in _lines(path):
        try:
            o = json.loads(d)
        except ValueError:
            continue
        if isinstance(o, dict):
            out.append(o)
    return out


def _id_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, dict) and set(v) == {"$oid"} and isinstance(v["$oid"], str) \
            and re.fullmatch("[0-9a-fA-F]{24}", v["$oid"]):
        return v["$oid"].lower()
    return None if v is None else json.dumps(v)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def test_count_by_dataset(spark, tables):
    con = duckdb.connect()
    want = dict(con.execute(f"select coll, count(*) from '{tables}/event_docs.parquet' group by 1").fetchall())
    got = {r.coll: r.documents for r in store.count_by_dataset(spark, tables).collect()}
    assert got == want


def test_product_view_counts(spark, tables):
    views, devices = Counter(), defaultdict(set)
    for o in _objects(tables):
        if o.get("collection") != "product_page_view":
            continue
        pid = _text(o.get("product_id"))
        views[pid] += 1
        if isinstance(o.get("device_id"), str):
            devices[pid].add(o["device_id"])
    got = {r.product_id: (r.views, r.devices) for r in store.product_view_counts(spark, tables).collect()}
    assert got == {p: (n, len(devices[p])) for p, n in views.items()}


def _page(u):
    return re.split(r"[?#]", u, maxsplit=1)[0]


def _moves(path):
    moves, devices = Counter(), defaultdict(set)
    for o in _objects(path):
        r, c = o.get("referrer_url"), o.get("current_url")
        if isinstance(r, str) and isinstance(c, str) and r and c:
            key = (_page(r), _page(c))
            moves[key] += 1
            if isinstance(o.get("device_id"), str):
                devices[key].add(o["device_id"])
    return moves, devices


def test_page_transition_counts(spark, tables):
    moves, devices = _moves(tables)
    got = {(r.from_page, r.to_page): (r.moves, r.devices)
           for r in store.page_transition_counts(spark, tables).collect()}
    assert got == {k: (n, len(devices[k])) for k, n in moves.items()}


def test_url_rank(spark, tables):
    import numpy as np

    moves, _ = _moves(tables)
    pages = sorted({p for e in moves for p in e})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    out = np.zeros(n)
    for (a, _b), w in moves.items():
        out[idx[a]] += w
    m = np.zeros((n, n))
    for (a, b), w in moves.items():
        m[idx[b], idx[a]] += w / out[idx[a]]
    dangling = (out == 0).astype(float)
    system = np.eye(n) - 0.85 * m - 0.85 * np.outer(np.ones(n), dangling) / n
    want = np.linalg.solve(system, np.full(n, 0.15 / n))
    got = {r.page: r.rank for r in store.url_rank(spark, tables).collect()}
    assert set(got) == set(pages)
    assert max(abs(got[p] - want[idx[p]]) / want[idx[p]] for p in pages) < 1e-6


def test_device_identity_groups(spark, tables):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for o in _objects(tables):
        dev = o.get("device_id")
        if not isinstance(dev, str):
            continue
        parent.setdefault(dev, dev)
        mail = o.get("email_address")
        if isinstance(mail, str) and mail.strip():
            by_email[mail.strip().lower()].append(dev)
    for devs in by_email.values():
        for d in devs[1:]:
            a, b = find(devs[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for d in parent:
        groups[find(d)].append(d)
    want = {d: min(ds) for ds in groups.values() for d in ds}
    got = {r.device_id: r.group_id for r in store.device_identity_groups(spark, tables).collect()}
    assert got == want


def test_duplicate_id_report(spark, tables):
    copies, versions = Counter(), defaultdict(set)
    for o in _objects(tables):
        i = _id_text(o.get("_id")) if "_id" in o else None
        if i is None:
            continue
        copies[i] += 1
        versions[i].add(json.dumps(o, sort_keys=True))
    want = {i: (n, len(versions[i])) for i, n in copies.items() if n >= 2}
    got = {r._id: (r.copies, r.versions) for r in store.duplicate_id_report(spark, tables).collect()}
    assert got == want


def _messages(path):
    con = duckdb.connect()
    return con.execute(f"select partition, \"offset\", timestamp, value from '{path}/topic_messages.parquet'").fetchall()


def _reason(value):
    if value is None:
        return "unparseable"
    try:
        o = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return "unparseable"
    if not isinstance(o, dict):
        return "unparseable"
    if "time_stamp" not in o:
        return "absent"
    t = o["time_stamp"]
    if t is None:
        return "null"
    if isinstance(t, bool) or not isinstance(t, int) or not -2**63 <= t < 2**63:
        return "not_integer"
    return "non_positive" if t <= 0 else "ok"


def test_cart_pair_counts(spark, tables):
    want = Counter()
    for *_x, v in _messages(tables):
        try:
            o = json.loads(bytes(v).decode("utf-8"))
        except (ValueError, TypeError):
            continue
        if not isinstance(o, dict):
            continue
        t = o.get("time_stamp")
        if not (isinstance(t, int) and not isinstance(t, bool) and t > 0):
            continue
        if o.get("collection") != "checkout_success" or not isinstance(o.get("cart_products"), list):
            continue
        ids = sorted({it["product_id"] for it in o["cart_products"]
                      if isinstance(it, dict) and isinstance(it.get("product_id"), int)
                      and not isinstance(it.get("product_id"), bool)
                      and -2**31 <= it["product_id"] < 2**31})
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                want[(a, b)] += 1
    got = {(r.product_a, r.product_b): r.carts for r in totals.cart_pair_counts(spark, tables).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("name", ["upsert_totals", "accumulate_totals", "reconcile_totals"])
def test_result_table_jobs_run(spark, tables, name):
    assert getattr(totals, name)(spark, tables).count() >= 0


def test_recommendations_read_few_partners_of_a_hot_product(spark):
    """Made-up shoppers: all view product 0, which was bought with 400 others."""
    rng = random.Random(3)
    events = [{"device_id": f"d{i}", "collection": "product_page_view", "product_id": p}
              for i in range(60) for p in {0, rng.randrange(9), rng.randrange(400)}]
    carts = [[0, 1 + i % 400, *rng.sample(range(9), 2)] for i in range(600)]
    events += [{"device_id": f"d{i % 80}", "collection": "checkout_success",
                "cart_products": [{"product_id": p} for p in cart]} for i, cart in enumerate(carts)]
    docs = spark.createDataFrame([(json.dumps(e),) for e in events], "doc string").select(F.parse_json("doc").alias("j"))
    whole = sorted(map(tuple, recommend.recommend(docs, most=10**6).collect()))
    assert len(whole) == 800
    for most in (0, 20, 399):
        assert sorted(map(tuple, recommend.recommend(docs, most=most).collect())) == whole
    views = spark.createDataFrame([(f"d{i}", "0", 1.0, False) for i in range(60)], "device_id string, product_id string, w double, owned boolean")
    ranked = recommend.ranked_partners(recommend.co_purchases(recommend.interactions(docs)), 200)
    assert recommend.first_partners(recommend.reading_depths(views, ranked, 10), ranked).count() == 600
