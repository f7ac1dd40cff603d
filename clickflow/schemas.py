"""Schemas, field lists and the currency table shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 currency tokens of the result table, in column order, with the
# column each one is summed into.  Tokens are matched exactly; the `_USD`
# suffix only spells out the dollar sign, nothing is converted.
CURRENCY_COLUMNS: list[tuple[str, str]] = [
    ("MXN $", "total_MXN_USD"),
    ("Ft", "total_Ft"),
    ("zł", "total_PLN"),
    ("CLP", "total_CLP"),
    ("SGD $", "total_SGD_USD"),
    ("AU $", "total_AU_USD"),
    ("HKD $", "total_HKD_USD"),
    ("NZD $", "total_NZD_USD"),
    ("$", "total_USD"),
    ("£", "total_GBP"),
    ("CAD $", "total_CAD_USD"),
    ("￥", "total_JPY"),  # full-width yen sign U+FFE5, not U+00A5
    ("€", "total_EUR"),
]
CURRENCY_TOKENS = [tok for tok, _ in CURRENCY_COLUMNS]
TOTAL_COLUMNS = [name for _, name in CURRENCY_COLUMNS]

TOTAL_TYPE = T.DecimalType(18, 2)
TOTALS_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType())]
    + [T.StructField(c, TOTAL_TYPE) for c in TOTAL_COLUMNS]
)

# Exact decimal types for money: cleaned prices and line totals.
PRICE_TYPE = T.DecimalType(24, 6)
LINE_TOTAL_TYPE = T.DecimalType(38, 6)

# Event type of a successful checkout, compared exactly.
CHECKOUT_SUCCESS = "checkout_success"
PRODUCT_PAGE_VIEW = "product_page_view"

# Required and declared top-level fields of a stored event document.
REQUIRED_FIELDS = ["_id", "time_stamp", "current_url", "collection"]
DECLARED_FIELDS = [
    "_id", "time_stamp", "ip", "user_agent", "resolution", "user_id_db",
    "device_id", "api_version", "store_id", "local_time",
    "show_recommendation", "current_url", "referrer_url", "email_address",
    "recommendation", "utm_source", "utm_medium", "collection", "product_id",
    "option", "cart_products",
]

# Fields a replayed topic message carries, and fields of an extract record.
REPLAY_FIELDS = ["_id", "time_stamp", "current_url", "referrer_url", "collection", "cart_products"]
EXTRACT_FIELDS = [
    "_id", "device_id", "time_stamp", "current_url", "referrer_url",
    "email_address", "collection", "product_id", "option",
]

# Fixed schema of a topic message value (six fields).
_MESSAGE_OPTION = T.StructType([
    T.StructField("option_label", T.StringType()),
    T.StructField("option_id", T.IntegerType()),
    T.StructField("value_label", T.StringType()),
    T.StructField("value_id", T.IntegerType()),
])
MESSAGE_CART_ITEM = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("price", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("option", T.ArrayType(_MESSAGE_OPTION)),
])
MESSAGE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("current_url", T.StringType()),
    T.StructField("referrer_url", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("cart_products", T.ArrayType(MESSAGE_CART_ITEM)),
])

# Typed landing table of stored events.
EVENT_OPTION = T.StructType([
    T.StructField("option_label", T.StringType()),
    T.StructField("option_id", T.StringType()),
    T.StructField("value_label", T.StringType()),
    T.StructField("value_id", T.StringType()),
])
EVENT_CART_ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("price", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("option", T.ArrayType(EVENT_OPTION)),
])
_STRING_FIELDS = {
    "ip", "user_agent", "resolution", "user_id_db", "device_id", "api_version",
    "store_id", "local_time", "show_recommendation", "current_url",
    "referrer_url", "email_address", "utm_source", "utm_medium", "collection",
    "product_id",
}


def _event_field(name: str) -> T.StructField:
    if name == "_id" or name in _STRING_FIELDS:
        return T.StructField(name, T.StringType())
    if name == "time_stamp":
        return T.StructField(name, T.LongType())
    if name == "recommendation":
        return T.StructField(name, T.BooleanType())
    if name == "option":
        return T.StructField(name, T.ArrayType(EVENT_OPTION))
    return T.StructField(name, T.ArrayType(EVENT_CART_ITEM))


EVENT_SCHEMA = T.StructType([_event_field(f) for f in DECLARED_FIELDS])

# Columns of a topic read as the Kafka source gives them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CART_LINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("currency", T.StringType()),
    T.StructField("line_total", LINE_TOTAL_TYPE),
])
