"""Reading price text as exact decimals.

Two readings are offered.  ``strip`` deletes every character but digits and
'.', then reads the rest as a decimal; it ignores locales, so ``30,00``
becomes 3000 and ``1.234,56`` becomes 1.23456.  ``locale`` reads the decimal
mark: within the span from the first to the last digit, a final '.' or ','
followed by one or two digits is the mark, every other non-digit is grouping,
and a '-' before the first digit makes the value negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.schemas import PRICE_TYPE


def _to_decimal(text: Column) -> Column:
    """Digits with at most one '.' as an exact decimal, NULL for other text.
    A number too large for the type is an error: as NULL, its sales would
    silently be missing from the totals."""
    too_large = F.regexp_like(text, F.lit(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"))
    error = F.raise_error(F.concat(F.lit("price out of range: "), text)).cast(PRICE_TYPE)
    return F.coalesce(text.try_cast(PRICE_TYPE), F.when(too_large, error))


def strip_price(price: Column) -> Column:
    """Delete all but digits and '.', read as DECIMAL(24,6); NULL if unreadable."""
    return _to_decimal(F.regexp_replace(price, r"[^0-9.]", ""))


def locale_price(price: Column) -> Column:
    """Read a price by its decimal mark and grouping, keeping the sign."""
    span = F.regexp_extract(price, r"(?s)[0-9](.*[0-9])?", 0)
    mark = r"(?s)^(.*)[.,]([0-9]{1,2})$"
    has_mark = F.regexp_like(span, F.lit(mark))
    whole = F.regexp_replace(F.regexp_extract(span, mark, 1), r"[^0-9]", "")
    frac = F.regexp_extract(span, mark, 2)
    digits = F.when(has_mark, F.concat(whole, F.lit("."), frac)).otherwise(
        F.regexp_replace(span, r"[^0-9]", "")
    )
    value = F.when(span != "", _to_decimal(digits))
    negative = F.regexp_like(price, F.lit(r"(?s)^[^0-9]*-"))
    return F.when(negative, -value).otherwise(value)


def read_price(price: Column, mode: str = "strip") -> Column:
    """Price reading by mode name: ``"strip"`` (default) or ``"locale"``."""
    if mode == "strip":
        return strip_price(price)
    if mode == "locale":
        return locale_price(price)
    raise ValueError(f"unknown price mode {mode!r}; use 'strip' or 'locale'")
