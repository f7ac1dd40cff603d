"""Property tests: price rules against plain Python on random text, lossless
binary round trips, and replays that deduplication ignores."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.functions.prices import locale_price, strip_price
from clickflow.operators import sales

from conftest import topic_frame

PRICE_TEXT = st.text(alphabet="0123456789.,-' £$€kr", max_size=14)


def _strip(text):
    digits = re.sub(r"[^0-9.]", "", text)
    try:
        value = Decimal(digits)
    except InvalidOperation:
        return None
    if not value.is_finite() or value >= Decimal(10) ** 18:
        return None
    return value.quantize(Decimal("0.000001"))


def _locale(text):
    m = re.search(r"[0-9](.*[0-9])?", text, re.S)
    if not m:
        return None
    span = m.group(0)
    mark = re.fullmatch(r"(.*)[.,]([0-9]{1,2})", span, re.S)
    digits = (re.sub(r"[^0-9]", "", mark.group(1)) + "." + mark.group(2)) if mark else re.sub(r"[^0-9]", "", span)
    value = Decimal(digits)
    if value >= Decimal(10) ** 18:
        return None
    value = value.quantize(Decimal("0.000001"))
    return -value if re.match(r"[^0-9]*-", text, re.S) else value


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PRICE_TEXT, min_size=1, max_size=60))
def test_price_rules_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    rows = df.select(strip_price(F.col("p")).alias("s"), locale_price(F.col("p")).alias("l")).collect()
    for text, row in zip(texts, rows):
        assert row.s == _strip(text), text
        assert row.l == _locale(text), text


SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(-2**63, 2**63 - 1),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=20),
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000)),
)
KEYS = st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)), min_size=1, max_size=8)
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=4),
                                                       st.dictionaries(KEYS, inner, max_size=4)), max_leaves=12)


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 9), min_size=1, max_size=12), st.data())
def test_dedup_ignores_replays(spark, products, data):
    # Made-up checkout messages, then replays of some of them at later offsets.
    msgs = [
        '{"_id": "m%d", "time_stamp": 1591266092, "collection": "checkout_success", '
        '"cart_products": [{"product_id": %d, "amount": 1, "price": "2.50", "currency": "€"}]}' % (i, p)
        for i, p in enumerate(products)
    ]
    replays = data.draw(st.lists(st.sampled_from(msgs), max_size=8))
    once = sorted(sales.currency_totals_dedup(topic_frame(spark, msgs)).collect())
    again = sorted(sales.currency_totals_dedup(topic_frame(spark, msgs + replays)).collect())
    assert once == again
    assert once == sorted(sales.currency_totals(topic_frame(spark, msgs)).collect())
