"""From checkout messages to per-product sales totals per currency token.

The plan is one narrow parse of each message, the two message filters
(``time_stamp > 0`` and an exact ``checkout_success``) folded into the
explode so that the JSON is parsed once, an exact-decimal price, and one
aggregation whose 13 conditional sums are combined map-side before the only
shuffle.  A hot product costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.json import parse_typed
from clickflow.functions.prices import read_price
from clickflow.functions.time import epoch_timestamp
from clickflow.schemas import (
    CHECKOUT_SUCCESS,
    CURRENCY_COLUMNS,
    LINE_TOTAL_TYPE,
    PRICE_TYPE,
    TOTAL_COLUMNS,
    TOTAL_TYPE,
)


def checkout_schema(id_as_text: bool = False, with_options: bool = False) -> T.StructType:
    """The narrow message schema the sales jobs parse: only the fields they use."""
    item = [
        T.StructField("product_id", T.StringType() if id_as_text else T.IntegerType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("price", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
    if with_options:
        item.append(T.StructField("option", T.ArrayType(T.StructType([
            T.StructField("option_label", T.StringType()),
            T.StructField("value_label", T.StringType()),
        ]))))
    return T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("cart_products", T.ArrayType(T.StructType(item))),
    ])


def is_kept_checkout(m: Column) -> Column:
    """The currency job's message filter: ``time_stamp > 0`` and the event
    type exactly ``checkout_success``."""
    return (m["time_stamp"] > 0) & (m["collection"] == F.lit(CHECKOUT_SUCCESS))


def coerce_product_id(text: Column) -> Column:
    """Product id sent as a JSON integer or as digit text (one optional
    leading '-') within 32 bits; NULL for anything else."""
    return F.when(F.regexp_like(text, F.lit(r"^-?[0-9]+$")), text.try_cast("int"))


def parse_checkouts(
    source: DataFrame,
    text: Column,
    keep: list[str] | None = None,
    coerce_ids: bool = False,
    with_options: bool = False,
) -> DataFrame:
    """Parse message text with the narrow checkout schema into column ``m``."""
    schema = checkout_schema(id_as_text=coerce_ids, with_options=with_options)
    return parse_typed(source, text, schema, keep)


def explode_checkout_items(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per cart item of kept checkout messages, ``line_no`` being its
    0-based position; a null or empty cart gives no row."""
    m = F.col("m")
    cart = F.when(is_kept_checkout(m), m["cart_products"])
    return parsed.select(
        *(keep or []),
        m["time_stamp"].alias("time_stamp"),
        F.posexplode(cart).alias("line_no", "item"),
    )


def price_lines(
    items: DataFrame,
    keep: list[str] | None = None,
    price_mode: str = "strip",
    coerce_ids: bool = False,
) -> DataFrame:
    """Project cart items to priced lines and drop unreadable prices."""
    item = F.col("item")
    product = coerce_product_id(item["product_id"]) if coerce_ids else item["product_id"]
    price = read_price(item["price"], price_mode)
    lines = items.select(
        *(keep or []),
        product.alias("product_id"),
        item["amount"].alias("amount"),
        price.alias("price"),
        item["currency"].alias("currency"),
    ).where(F.col("price").isNotNull())
    return lines.withColumn("line_total", line_total(F.col("amount"), F.col("price")))


def line_total(amount: Column, price: Column) -> Column:
    """Amount times price as an exact decimal; NULL if either is NULL."""
    return (amount.cast(T.DecimalType(10, 0)) * price).cast(LINE_TOTAL_TYPE)


def cart_lines(topic: DataFrame, price_mode: str = "strip") -> DataFrame:
    """Priced cart lines of kept checkout messages, keyed by partition,
    offset and line_no: the fact table behind the currency totals."""
    parsed = parse_checkouts(topic, F.col("value").cast("string"), keep=["partition", "offset"])
    items = explode_checkout_items(parsed, keep=["partition", "offset"])
    lines = price_lines(
        items, keep=["partition", "offset", "line_no", "time_stamp"], price_mode=price_mode
    )
    return lines.select(
        "partition", "offset", F.col("line_no").cast("int").alias("line_no"),
        epoch_timestamp(F.col("time_stamp")).alias("event_time"),
        "product_id", "amount", F.col("price").cast(PRICE_TYPE).alias("price"),
        "currency", "line_total",
    )


def sum_by_currency(lines: DataFrame) -> DataFrame:
    """Pivot priced lines into the result table: one row per product (a NULL
    id counted as 0), one exact sum per currency token, zero-filled, rounded
    half-up to cents once after summing.

    Lines in other currencies still give their product a row of zeros.
    """
    product = F.coalesce(F.col("product_id").cast("long"), F.lit(0).cast("long"))
    sums = [
        F.sum(F.when(F.col("currency") == F.lit(tok), F.col("line_total"))).alias(name)
        for tok, name in CURRENCY_COLUMNS
    ]
    totals = lines.groupBy(product.alias("product_id")).agg(*sums)
    return totals.select(
        "product_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL_TYPE).alias(c) for c in TOTAL_COLUMNS],
    )


def checkout_lines_from_text(
    source: DataFrame,
    text: Column,
    price_mode: str = "strip",
    coerce_ids: bool = False,
) -> DataFrame:
    """Priced checkout lines (product_id, amount, price, currency, line_total)
    from any frame of message texts."""
    parsed = parse_checkouts(source, text, coerce_ids=coerce_ids)
    items = explode_checkout_items(parsed)
    return price_lines(items, price_mode=price_mode, coerce_ids=coerce_ids)


def currency_totals(
    topic: DataFrame, price_mode: str = "strip", coerce_ids: bool = False
) -> DataFrame:
    """Total sales of each product in each of the 13 currency tokens over all
    successful checkout messages of a topic read.  Every message counts,
    replays included."""
    lines = checkout_lines_from_text(
        topic, F.col("value").cast("string"), price_mode=price_mode, coerce_ids=coerce_ids
    )
    return sum_by_currency(lines)


def first_copy_per_id(parsed: DataFrame) -> DataFrame:
    """Collapse parsed messages sharing a non-null ``_id`` to the copy with the
    earliest producer timestamp, then smallest partition, then offset.
    Messages without an ``_id`` are each kept.

    Only what the totals need travels: each message is first reduced to its
    cart if it passes the checkout filters, else NULL (the choice of copy
    still happens before any filter).  ``min_by`` is a partial aggregate, so
    a heavily replayed id is reduced inside every task before the shuffle
    instead of sorting all its copies in one task.
    """
    m = F.col("m")
    kept = parsed.select(
        m["_id"].alias("_id"), "timestamp", "partition", "offset",
        F.when(is_kept_checkout(m), m["cart_products"]).alias("cart"),
    )
    order = F.struct("timestamp", "partition", "offset")
    first = kept.where(F.col("_id").isNotNull()).groupBy("_id").agg(F.min_by("cart", order).alias("cart"))
    rest = kept.where(F.col("_id").isNull()).select("cart")
    return first.select("cart").unionByName(rest)


def currency_totals_dedup(topic: DataFrame) -> DataFrame:
    """Currency totals counting each message ``_id`` once."""
    parsed = parse_checkouts(
        topic, F.col("value").cast("string"), keep=["timestamp", "partition", "offset"]
    )
    carts = first_copy_per_id(parsed).where(F.col("cart").isNotNull())
    items = carts.select(F.posexplode("cart").alias("line_no", "item"))
    return sum_by_currency(price_lines(items))


def currency_totals_from_docs(event_docs: DataFrame, collection: str = "summary") -> DataFrame:
    """Currency totals straight from stored event documents of a collection,
    each document read as a message is."""
    lines = event_docs.where(F.col("coll") == F.lit(collection))
    return sum_by_currency(checkout_lines_from_text(lines, F.col("doc")))
