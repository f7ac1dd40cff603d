"""Message typing on made-up odd messages, and the store-versus-topic
replay jobs against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from clickflow.operators import sales
from clickflow.plans import store
from clickflow.sources.store import object_documents
from clickflow.sources.topic import parse_messages, quarantine_bad_messages

from conftest import topic_frame
from test_contract_brute_force import doc_id


def test_odd_cart_items_cost_only_themselves(spark):
    # Made-up checkouts: a text and a null beside cart items, prices as numbers.
    items = (
        '"gift", {"product_id": 1, "amount": 1, "price": 12345678.55, "currency": "$"}, null, '
        '{"product_id": 2, "amount": 2, "price": 0.0005, "currency": "$"}'
    )
    kept = '{"time_stamp": 5, "collection": "checkout_success", "cart_products": [%s]}' % items
    values = [kept, kept + " junk", kept + "} junk", kept.replace('"time_stamp": 5', '"time_stamp": 5.0'),
              kept.replace('"time_stamp": 5', '"time_stamp": 0, "time_stamp": 5')]
    topic = topic_frame(spark, values)
    got = [(r.offset, r.line_no, r.product_id, r.price) for r in sales.cart_lines(topic).collect()]
    prices = [(1, 1, Decimal("12345678.55")), (3, 2, Decimal("0.0005"))]
    assert sorted(got) == [(offset, *line) for offset in (0, 4) for line in prices]
    assert [r.offset for r in quarantine_bad_messages(topic).orderBy("offset").collect()] == [1, 2]


def test_message_typing(spark):
    # Made-up messages with wrongly typed fields.
    values = [
        '{"_id": 123, "time_stamp": "12", "collection": true, "cart_products": [null, '
        '{"product_id": "106", "amount": 3000000000, "price": 9.99, "currency": "€", "option": {"x": 1}}, '
        '{"product_id": 7, "amount": 2, "price": "1", "currency": "$", "option": [{"option_id": "5", "value_id": 6}]}]}',
        '{"_id": "a", "time_stamp": 1.0, "cart_products": {"not": "a list"}}',
        "[1, 2]",
        None,
    ]
    rows = parse_messages(topic_frame(spark, values)).orderBy("offset").collect()
    first = rows[0]
    assert (first._id, first.time_stamp, first.collection) == ("123", None, "true")
    assert first.cart_products[0] is None
    assert tuple(first.cart_products[1])[:4] == (None, None, "9.99", "€")
    assert first.cart_products[1].option is None
    assert first.cart_products[2].option[0].option_id is None
    assert first.cart_products[2].option[0].value_id == 6
    assert (rows[1]._id, rows[1].time_stamp, rows[1].cart_products) == ("a", None, None)
    assert all(getattr(rows[2], f) is None for f in ("_id", "time_stamp", "cart_products"))
    assert rows[3]._id is None


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _store_ids(tables):
    con = duckdb.connect()
    ids = Counter()
    for (d,) in con.execute(f"select doc from '{tables}/event_docs.parquet' where coll = 'summary'").fetchall():
        try:
            o = json.loads(d)
        except ValueError:
            continue
        if isinstance(o, dict) and doc_id(o) is not None:
            ids[doc_id(o)] += 1
    return ids


def _topic_ids(tables):
    con = duckdb.connect()
    ids = Counter()
    for (v,) in con.execute(f"select value from '{tables}/topic_messages.parquet'").fetchall():
        try:
            o = json.loads(bytes(v).decode("utf-8"))
        except (ValueError, TypeError):
            continue
        if isinstance(o, dict) and doc_id(o) is not None:
            ids[doc_id(o)] += 1
    return ids


def test_replay_gap_report(spark, tables):
    s, t = _store_ids(tables), _topic_ids(tables)
    want = {i: ("store_only", n) for i, n in s.items() if i not in t}
    want.update({i: ("topic_only", n) for i, n in t.items() if i not in s})
    got = {r._id: (r.side, r.copies) for r in store.replay_gap_report(spark, tables).collect()}
    assert got == want


def test_replay_new_events(spark, tables):
    s, t = _store_ids(tables), _topic_ids(tables)
    got = [r._id for r in store.replay_new_events(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {i for i in s if i not in t}


def test_json_scalars_are_values_but_not_objects(spark):
    values = ["5", '"text"', "null", "[1]", "tru", ""]
    got = quarantine_bad_messages(topic_frame(spark, values)).orderBy("offset").collect()
    assert [r["reason"] for r in got] == ["not_object"] * 4 + ["not_json", "empty"]
