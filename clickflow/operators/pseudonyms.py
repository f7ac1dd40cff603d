"""Copies of events in which persons cannot be recognised.

A pseudonym is the keyed hash (HMAC-SHA256) of a value.  With the same key a
value always gets the same pseudonym, so visits, carts and later copies still
join; without the key nobody can test a guess.  Each column has a key of its
own, derived from the secret one, so equal values of two columns look unrelated.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import strip_space

PERSONAL = ("device_id", "user_id_db", "email_address", "ip")
URLS = ("current_url", "referrer_url")
_BLOCK = 64


def _pads(key: bytes, column: str) -> tuple[bytearray, bytearray]:
    """The inner and outer pad of HMAC for a column's own key."""
    own = hmac.digest(key, column.encode(), hashlib.sha256).ljust(_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in own), bytearray(b ^ 0x5C for b in own)


def _pseudonym(value: Column, inner: Column, outer: Column) -> Column:
    first = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def pseudonymised(events: DataFrame, key: bytes) -> DataFrame:
    """``events`` with pseudonyms for devices, logins, email addresses and ips,
    and urls cut before their query or fragment.  Email addresses are compared
    trimmed and in lower case; null stays null.

    The pads reach the executors as a table of one row, not as literals, which
    plans and event logs would show to their readers.
    """
    if len(key) < 16:
        raise ValueError("the secret key needs at least 16 bytes")
    pads = [pad for column in PERSONAL for pad in _pads(key, column)]
    names = [f"{pad}_pad_{column}" for column in PERSONAL for pad in ("inner", "outer")]
    keys = events.sparkSession.createDataFrame([tuple(pads)], ", ".join(f"{n} binary" for n in names))
    values = {c: F.col(c) for c in PERSONAL} | {"email_address": F.lower(strip_space(F.col("email_address")))}
    changed = {c: _pseudonym(v, F.col(f"inner_pad_{c}"), F.col(f"outer_pad_{c}")) for c, v in values.items()}
    changed |= {c: F.regexp_extract(c, r"^[^?#]*", 0) for c in URLS}
    return events.join(F.broadcast(keys)).select(*[changed.get(c, F.col(c)).alias(c) for c in events.columns])
