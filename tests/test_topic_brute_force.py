"""Topic jobs against plain Python over the small and odd tables."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from clickflow.plans import totals

from test_contract_brute_force import is_int


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _values(tables):
    con = duckdb.connect()
    return con.execute(f'select partition, "offset", value from \'{tables}/topic_messages.parquet\'').fetchall()


def _reason(v):
    if v is None:
        return "null_value"
    raw = bytes(v)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json"
    if text.strip(" \t\r\n") == "":
        return "empty"
    try:
        o = json.loads(text)
    except ValueError:
        return "not_json"
    return None if isinstance(o, dict) else "not_object"


def _kept_items(tables):
    out = []
    for p, off, v in _values(tables):
        try:
            o = json.loads(bytes(v).decode("utf-8"))
        except (ValueError, TypeError):
            continue
        if not isinstance(o, dict) or not (is_int(o.get("time_stamp"), 64) and o["time_stamp"] > 0):
            continue
        if o.get("collection") != "checkout_success" or not isinstance(o.get("cart_products"), list):
            continue
        for i, it in enumerate(o["cart_products"]):
            out.append((p, off, i, it if isinstance(it, dict) else None))
    return out


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _strip(text):
    if text is None:
        return None
    try:
        d = Decimal(re.sub(r"[^0-9.]", "", text))
    except InvalidOperation:
        return None
    return d.quantize(Decimal("0.000001"))


def _locale(text):
    if text is None:
        return None
    m = re.search(r"[0-9](.*[0-9])?", text, re.S)
    if not m:
        return None
    span = m.group(0)
    mark = re.fullmatch(r"(.*)[.,]([0-9]{1,2})", span, re.S)
    digits = (re.sub(r"[^0-9]", "", mark.group(1)) + "." + mark.group(2)) if mark else re.sub(r"[^0-9]", "", span)
    value = Decimal(digits).quantize(Decimal("0.000001"))
    return -value if re.match(r"[^0-9]*-", text, re.S) else value


def test_price_mode_disagreements(spark, tables):
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for *_k, it in _kept_items(tables):
        price = _as_text(it.get("price")) if it else None
        cur = _as_text(it.get("currency")) if it else None
        s, loc = _strip(price), _locale(price)
        a = acc[cur]
        a[0] += 1
        a[1] += s != loc
        a[2] += s is None
        a[3] += loc is None
    got = {r.currency: [r.lines, r.differ, r.strip_null, r.locale_null]
           for r in totals.price_mode_disagreements(spark, tables).collect()}
    assert got == dict(acc)


def test_cart_option_counts(spark, tables):
    choices, lines = Counter(), defaultdict(set)
    for p, off, i, it in _kept_items(tables):
        if not it or not isinstance(it.get("option"), list):
            continue
        for e in it["option"]:
            e = e if isinstance(e, dict) else {}
            key = (_as_text(e.get("option_label")), _as_text(e.get("value_label")))
            choices[key] += 1
            lines[key].add((p, off, i))
    got = {(r.option_label, r.value_label): (r.choices, r.lines)
           for r in totals.cart_option_counts(spark, tables).collect()}
    assert got == {k: (n, len(lines[k])) for k, n in choices.items()}


def test_heavy_hitter_products(spark, tables):
    counts = Counter()
    for *_k, it in _kept_items(tables):
        if it is None or _strip(_as_text(it.get("price"))) is None:
            continue
        pid = it.get("product_id")
        counts[pid if is_int(pid, 32) else None] += 1
    n = sum(counts.values())
    got = {r.product_id: r.share_est for r in totals.heavy_hitter_products(spark, tables).collect()}
    must = {p for p, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for p, share in got.items():
        assert counts[p] >= 0.005 * n and abs(share - counts[p] / n) <= 0.005
