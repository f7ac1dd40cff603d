"""The single steps of the currency, replay and extract jobs, each runnable
on its own over the whole tables, to inspect the data at that step.

The currency job is the chain: read_topic -> decode_message -> flatten_event
-> filter_valid_time -> epoch_to_timestamp -> filter_event_type ->
explode_cart -> project_cart_line -> clean_price -> filter_priced_lines ->
line_total -> sum_sales -> pivot_currency -> fill_missing_totals ->
rename_currency_columns -> cast_output_types.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.json import field, id_text
from clickflow.functions.prices import strip_price
from clickflow.functions.time import epoch_timestamp
from clickflow.operators import projection, sales
from clickflow.plans.store import ensure_landing_table, write_json_lines
from clickflow.schemas import CHECKOUT_SUCCESS, CURRENCY_COLUMNS, LINE_TOTAL_TYPE, TOTAL_COLUMNS, TOTAL_TYPE
from clickflow.sources import store
from clickflow.sources import topic as topic_source
from clickflow.sources.tables import fresh_dir, read_table


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _summary_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "event_docs")
    return store.object_documents(docs, "summary", keep_decimals=True)


# Sources and sinks ----------------------------------------------------------

def scan_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of collection ``summary``, as stored."""
    return store.collection_lines(read_table(spark, tables_dir, "event_docs"), "summary")


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic as one bounded read, with Kafka's columns."""
    return _topic(spark, tables_dir).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def publish_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay messages published as keyless records to a topic folder,
    read back as the records."""
    messages = projection.replay_messages(_summary_objects(spark, tables_dir))
    out = fresh_dir(spark, "product_views")
    topic_source.publish_to_folder(messages, out)
    return spark.read.parquet(out).select("key", "value", "topic")


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract records written as UTF-8 JSON lines, read back as text."""
    records = projection.extract_records(_summary_objects(spark, tables_dir))
    out = fresh_dir(spark, "export")
    if write_json_lines(records, out, "record") == 0:
        return spark.createDataFrame([], "value string")
    return spark.read.text(out)


def ensure_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the typed landing table, then ask again: the second call finds
    it and writes nothing, so the table holds each line once."""
    lines = store.collection_lines(read_table(spark, tables_dir, "event_docs"), "summary")
    name = f"landing_events_{uuid.uuid4().hex}"
    ensure_landing_table(lines, name)
    return ensure_landing_table(lines, name)


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents a replay moved, measured on the write itself."""
    messages = projection.replay_messages(_summary_objects(spark, tables_dir))
    obs = Observation("replayed")
    out = fresh_dir(spark, "product_views")
    topic_source.publish_to_folder(messages.observe(obs, F.count(F.lit(1)).alias("records")), out)
    return spark.createDataFrame([(int(obs.get["records"]),)], "records bigint")


# Projections and scalar functions ----------------------------------------------

def project_replay_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six replay fields of every ``summary`` object document."""
    return projection.replay_messages(_summary_objects(spark, tables_dir))


def project_extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine extract fields of every ``summary`` object document."""
    return projection.extract_records(_summary_objects(spark, tables_dir))


def stringify_object_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``_id`` of every ``summary`` object document as text, object ids
    as 24 lower-case hex characters."""
    docs = _summary_objects(spark, tables_dir)
    return docs.select(id_text(field(F.col("j"), "_id")).alias("_id"))


def encode_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay messages serialised as UTF-8 JSON bytes with a null key."""
    messages = projection.replay_messages(_summary_objects(spark, tables_dir))
    return topic_source.as_topic_records(messages, "product_views").select("key", "value")


def decode_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed against the fixed message schema, as a struct."""
    decoded = topic_source.decode_messages(_topic(spark, tables_dir), keep=["partition", "offset"])
    return decoded.withColumnRenamed("m", "event")


def flatten_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's six fields as columns."""
    return topic_source.parse_messages(_topic(spark, tables_dir))


def filter_valid_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose time_stamp is present and above 0."""
    return flatten_event(spark, tables_dir).where(F.col("time_stamp") > 0)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages with their time_stamp as a UTC timestamp."""
    return filter_valid_time(spark, tables_dir).withColumn(
        "event_time", epoch_timestamp(F.col("time_stamp"))
    )


def filter_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages of event type exactly ``checkout_success``."""
    return filter_valid_time(spark, tables_dir).where(F.col("collection") == F.lit(CHECKOUT_SUCCESS))


def explode_cart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cart item of kept checkout messages."""
    kept = filter_event_type(spark, tables_dir)
    return kept.select(
        "partition", "offset", F.posexplode("cart_products").alias("line_no", "item")
    )


def project_cart_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart items reduced to product, amount, price text and currency."""
    items = explode_cart(spark, tables_dir)
    return items.select(
        "partition", "offset", "line_no",
        F.col("item.product_id").alias("product_id"), F.col("item.amount").alias("amount"),
        F.col("item.price").alias("price_text"), F.col("item.currency").alias("currency"),
    )


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart lines with the price read by the strip rule (NULL if unreadable)."""
    return project_cart_line(spark, tables_dir).withColumn("price", strip_price(F.col("price_text")))


def filter_priced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart lines whose cleaned price is readable; a NULL amount stays."""
    return clean_price(spark, tables_dir).where(F.col("price").isNotNull())


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced cart lines with amount times price."""
    lines = filter_priced_lines(spark, tables_dir)
    return lines.withColumn("line_total", sales.line_total(F.col("amount"), F.col("price")))


# Aggregation and shaping ------------------------------------------------------

def _product_key() -> F.Column:
    return F.coalesce(F.col("product_id").cast("long"), F.lit(0).cast("long"))


def sum_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sales per product (NULL as 0) and currency text, every token."""
    return line_total(spark, tables_dir).groupBy(_product_key().alias("product_id"), "currency").agg(
        F.sum("line_total").alias("sales")
    )


def pivot_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales spread over the 13 tokens, one column per token, NULL where a
    product has no sale in it (other tokens give rows of NULLs)."""
    sums = [
        F.sum(F.when(F.col("currency") == F.lit(tok), F.col("line_total"))).alias(tok)
        for tok, _ in CURRENCY_COLUMNS
    ]
    return line_total(spark, tables_dir).groupBy(_product_key().alias("product_id")).agg(*sums)


def fill_missing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pivot with every missing sum as 0."""
    wide = pivot_currency(spark, tables_dir)
    return wide.select(
        "product_id",
        *[F.coalesce(F.col(f"`{tok}`"), F.lit(0)).cast(LINE_TOTAL_TYPE).alias(tok) for tok, _ in CURRENCY_COLUMNS],
    )


def rename_currency_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zero-filled pivot with the result table's column names, in order,
    before rounding."""
    filled = fill_missing_totals(spark, tables_dir)
    return filled.select("product_id", *[F.col(f"`{tok}`").alias(name) for tok, name in CURRENCY_COLUMNS])


def cast_output_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result rows with their output types: BIGINT key, totals rounded
    half-up to DECIMAL(18,2) once, after summing."""
    named = rename_currency_columns(spark, tables_dir)
    return named.select(
        F.col("product_id").cast("long").alias("product_id"),
        *[F.col(c).cast(TOTAL_TYPE).alias(c) for c in TOTAL_COLUMNS],
    )
