"""Reports over stored event documents: profiles, traffic and devices.

All of them take object documents with the parsed Variant ``j`` (see
:func:`clickflow.sources.store.object_documents`).  Distinct counts are
planned by Spark in two phases, so a hot product or day is de-duplicated
map-side before its final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.json import field, is_int64, json_kind, json_text
from clickflow.functions.time import epoch_day, epoch_timestamp
from clickflow.schemas import CHECKOUT_SUCCESS, DECLARED_FIELDS, PRODUCT_PAGE_VIEW


def count_by_dataset(event_docs: DataFrame) -> DataFrame:
    """Lines per collection of the store, every line counting."""
    return event_docs.groupBy("coll").agg(F.count(F.lit(1)).alias("documents"))


def sample_record(docs: DataFrame) -> DataFrame:
    """The line with the smallest ``_id`` text (then smallest doc text):
    a repeatable preview, empty when there is no such line."""
    best = docs.where(F.col("doc_id").isNotNull()).agg(
        F.min(F.struct(F.col("doc_id"), F.col("doc"))).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.doc_id").alias("_id"), F.col("b.doc").alias("doc")
    )


def _positive_seconds(j: Column) -> Column:
    ts = field(j, "time_stamp")
    secs = F.try_variant_get(ts, "$", "bigint")
    return F.when(is_int64(ts) & (secs > 0), secs)


def _text_or_null(v: Column) -> Column:
    """A value as text (JSON text for non-strings); NULL when absent or null."""
    return F.when(~F.is_variant_null(v), json_text(v))


def _device(j: Column) -> Column:
    v = field(j, "device_id")
    return F.when(json_kind(v) == "string", json_text(v))


def field_type_profile(docs: DataFrame) -> DataFrame:
    """Lines per (top-level field, JSON type)."""
    top = F.try_variant_get(F.col("j"), "$", "map<string,variant>")
    fields = docs.select("doc", F.explode_outer(top).alias("field", "v")).where(
        F.col("field").isNotNull()
    )
    kind = json_kind(F.col("v"))
    raw = F.from_json(F.col("doc"), "map<string,string>")[F.col("field")]
    keys = F.map_keys(F.try_variant_get(F.col("v"), "$", "map<string,variant>"))
    typ = (
        F.when((kind == "object") & (F.size(keys) == 1) & (keys[0] == F.lit("$oid")), "objectId")
        .when(kind == "number", F.when(F.regexp_like(raw, F.lit(r"^-?[0-9]+$")), "integer").otherwise("number"))
        .otherwise(kind)
    )
    return fields.groupBy("field", typ.alias("type")).agg(F.count(F.lit(1)).alias("documents"))


def undeclared_field_report(docs: DataFrame) -> DataFrame:
    """Top-level keys the contract does not declare: lines carrying each and
    the first and last UTC day of their positive integer time_stamps."""
    top = F.try_variant_get(F.col("j"), "$", "map<string,variant>")
    keys = F.filter(F.map_keys(top), lambda k: ~k.isin(DECLARED_FIELDS))
    rows = docs.select(
        _positive_seconds(F.col("j")).alias("ts"), F.explode_outer(keys).alias("field")
    ).where(F.col("field").isNotNull())
    return rows.groupBy("field").agg(
        F.count(F.lit(1)).alias("documents"),
        epoch_day(F.min("ts")).alias("first_day"),
        epoch_day(F.max("ts")).alias("last_day"),
    )


def duplicate_id_report(docs: DataFrame) -> DataFrame:
    """Ids on two or more lines: copies, and versions counted by parsed
    JSON value (the Variant's canonical text, keys sorted)."""
    canon = F.sha2(F.to_json(F.col("j")), 256)
    by_id = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("_id"), canon.alias("h")
    )
    return by_id.groupBy("_id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("h").alias("versions")
    ).where(F.col("copies") >= 2)


def event_type_daily_counts(docs: DataFrame) -> DataFrame:
    """Events and distinct devices per UTC day and event type; the day is NULL
    for times that no DATE can hold."""
    secs = _positive_seconds(F.col("j"))
    rows = docs.where(secs.isNotNull()).select(
        epoch_day(secs).alias("day"),
        _text_or_null(field(F.col("j"), "collection")).alias("collection"),
        _device(F.col("j")).alias("device"),
    )
    return rows.groupBy("day", "collection").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("device").alias("devices")
    )


def _product_views(docs: DataFrame) -> DataFrame:
    j = F.col("j")
    coll = field(j, "collection")
    views = docs.where((json_kind(coll) == "string") & (json_text(coll) == F.lit(PRODUCT_PAGE_VIEW)))
    return views.select(
        _text_or_null(field(j, "product_id")).alias("product_id"),
        _device(j).alias("device"),
    )


def product_view_counts(docs: DataFrame) -> DataFrame:
    """Product detail views and distinct viewing devices per product id text."""
    return _product_views(docs).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("device").alias("devices")
    )


def approx_distinct_devices_per_product(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewing devices per product."""
    return _product_views(docs).groupBy("product_id").agg(
        F.approx_count_distinct("device", rsd).cast("double").alias("devices_est")
    )


def approx_daily_devices(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active devices per UTC day; the day is
    NULL for times that no DATE can hold."""
    j = F.col("j")
    rows = docs.where(_positive_seconds(j).isNotNull())
    rows = rows.select(epoch_day(_positive_seconds(j)).alias("day"), _device(j).alias("device"))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("device", rsd).cast("double").alias("devices_est")
    )


def device_activity(docs: DataFrame) -> DataFrame:
    """Per device: events, distinct event types, successful checkouts, and
    first and last positive time_stamp."""
    j = F.col("j")
    coll = field(j, "collection")
    rows = docs.select(
        _device(j).alias("device_id"),
        _text_or_null(coll).alias("collection"),
        _positive_seconds(j).alias("ts"),
    ).where(F.col("device_id").isNotNull())
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("collection").alias("event_types"),
        F.count_if(F.col("collection") == F.lit(CHECKOUT_SUCCESS)).alias("checkouts"),
        epoch_timestamp(F.min("ts")).alias("first_seen"),
        epoch_timestamp(F.max("ts")).alias("last_seen"),
    )


def page_of(url: Column) -> Column:
    """A URL cut before its first '?' or '#'."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def page_moves(docs: DataFrame) -> DataFrame:
    """(from_page, to_page, device) of lines whose referrer and current URL
    are both non-empty text."""
    j = F.col("j")
    ref, cur = field(j, "referrer_url"), field(j, "current_url")
    ok = (json_kind(ref) == "string") & (json_kind(cur) == "string")
    rows = docs.where(ok).select(
        json_text(ref).alias("ref"), json_text(cur).alias("cur"), _device(j).alias("device")
    ).where((F.col("ref") != "") & (F.col("cur") != ""))
    return rows.select(
        page_of(F.col("ref")).alias("from_page"), page_of(F.col("cur")).alias("to_page"), "device"
    )


def page_transition_counts(docs: DataFrame) -> DataFrame:
    """Moves and distinct devices per (from_page, to_page)."""
    return page_moves(docs).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("device").alias("devices")
    )


def store_currency_mix(docs: DataFrame) -> DataFrame:
    """Checkout cart lines per (store_id, currency, price pattern), the
    pattern being the price text with each digit replaced by '9'."""
    j = F.col("j")
    coll = field(j, "collection")
    kept = docs.where(
        (json_kind(coll) == "string") & (json_text(coll) == F.lit(CHECKOUT_SUCCESS))
        & _positive_seconds(j).isNotNull()
    )
    cart = F.try_variant_get(j, "$.cart_products", "array<variant>")
    items = kept.select(
        _text_or_null(field(j, "store_id")).alias("store_id"), F.explode_outer(cart).alias("x")
    ).where(json_kind(F.col("x")) == "object")
    price = field(F.col("x"), "price")
    pattern = F.when(json_kind(price) == "string", F.regexp_replace(json_text(price), "[0-9]", "9"))
    return items.select(
        "store_id",
        _text_or_null(field(F.col("x"), "currency")).alias("currency"),
        pattern.alias("pattern"),
    ).groupBy("store_id", "currency", "pattern").agg(F.count(F.lit(1)).alias("lines"))


def replay_gap_report(store_ids: DataFrame, topic_ids: DataFrame) -> DataFrame:
    """Ids found on exactly one side, with the number of copies there.

    Both sides are counted per id first (map-side combined), so the full
    outer join sees one row per id and side, whatever the replay count.
    """
    s = store_ids.groupBy("_id").agg(F.count(F.lit(1)).alias("s"))
    t = topic_ids.groupBy("_id").agg(F.count(F.lit(1)).alias("t"))
    both = s.join(t, "_id", "full_outer")
    return both.where(F.col("s").isNull() | F.col("t").isNull()).select(
        "_id",
        F.when(F.col("t").isNull(), "store_only").otherwise("topic_only").alias("side"),
        F.coalesce("s", "t").alias("copies"),
    )


