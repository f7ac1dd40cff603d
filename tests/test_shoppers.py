"""Visit jobs against plain Python versions, over the given events and odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from clickflow.operators import pseudonyms
from clickflow.sources.tables import read_table

YEAR_10000 = 253402300800


@pytest.fixture(scope="module", params=["sf0.001", "odd", "busier"])
def events(request, spark, data_root):
    if request.param != "busier":
        return read_table(spark, os.path.join(data_root, request.param), "visit_events")
    # Made up for the test: time runs faster, few devices do everything, and some share an address.
    device = F.concat(F.lit("device "), F.crc32("device_id") % 40)
    address = F.concat(F.lit(" Person"), F.crc32(device) % 23, F.lit("@Example.org\u2003"))
    return read_table(spark, os.path.join(data_root, "sf0.001"), "visit_events").withColumns({
        "time_stamp": F.expr("time_stamp div 5"),
        "device_id": F.when(F.crc32("device_id") % 3 == 0, F.lit("the hot one")).otherwise(device),
        "email_address": F.when(F.crc32("_id") % 4 == 0, address),
        "user_id_db": F.when(F.crc32("_id") % 4 == 1, F.lit(" ")),
    }).checkpoint()


@pytest.fixture(scope="module")
def rows(events):
    return [r.asDict(recursive=True) for r in events.collect()]


def of_devices(rows, before=float("inf")):
    return [r for r in rows if r["device_id"] is not None and r["time_stamp"] is not None and 0 < r["time_stamp"] < before]


def visit_numbers(rows) -> dict:
    """Number of the visit at each second of a device."""
    times, out = defaultdict(set), {}
    for r in rows:
        times[r["device_id"]].add(r["time_stamp"])
    for device, seconds in times.items():
        last, number = None, 0
        for t in sorted(seconds):
            number += last is None or t - last > 1800
            out[device, t] = number
            last = t
    return out


def sales(cart) -> dict:
    """Exact sales per currency of the lines with a readable price."""
    out = {}
    for i in cart or []:
        digits = "".join(c for c in (i and i["price"]) or "" if c in "0123456789.")
        if digits.count(".") < 2 and digits.strip("."):
            amount = i["amount"]
            out[i["currency"]] = out.get(i["currency"], 0) + (0 if amount is None else amount * Decimal(digits))
    return out


def cents(x) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)


def by_name(pairs):
    return sorted(pairs, key=lambda p: (p[0] is not None, (p[0] or "").encode()))


def test_pseudonyms_are_keyed_hashes(events, rows):
    key = b"made up for this test"

    def hashed(column, value):
        own = hmac.digest(key, column.encode(), hashlib.sha256)
        return None if value is None else hmac.new(own, value.encode(), hashlib.sha256).hexdigest()

    want = []
    for r in rows:
        email = r["email_address"]
        changed = {c: hashed(c, r[c]) for c in ("device_id", "user_id_db", "ip")}
        changed["email_address"] = hashed("email_address", None if email is None else email.strip().lower())
        for c in ("current_url", "referrer_url"):
            changed[c] = None if r[c] is None else r[c].split("?")[0].split("#")[0]
        want.append(r | changed)
    copy = pseudonyms.pseudonymised(events, key)
    assert copy.dtypes == events.dtypes
    assert sorted(map(repr, want)) == sorted(repr(r.asDict(recursive=True)) for r in copy.collect())
    with pytest.raises(ValueError):
        pseudonyms.pseudonymised(events, b"short")
