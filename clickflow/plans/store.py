"""Jobs over the event store export (``event_docs``, lines of
``(coll, doc)``) and its typed landing table."""

from __future__ import annotations

import logging
import zlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.json import id_text, field
from clickflow.functions.json import json_kind, json_text
from clickflow.functions.text import strip_space
from clickflow.operators import graph, projection, recommend, store_reports, validation
from clickflow.schemas import DECLARED_FIELDS, EVENT_SCHEMA
from clickflow.sources import store, topic as topic_source
from clickflow.sources.tables import fresh_dir, read_table

SUMMARY = "summary"

log = logging.getLogger("clickflow")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_docs")


def _objects(spark: SparkSession, tables_dir: str, keep_decimals: bool = False) -> DataFrame:
    return store.object_documents(_docs(spark, tables_dir), SUMMARY, keep_decimals)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.collection_lines(_docs(spark, tables_dir), SUMMARY)


# Contract checks ----------------------------------------------------------

def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not objects or lack a required field (rule V1)."""
    return validation.check_rule(_summary(spark, tables_dir), "V1")


def check_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields of a type the contract forbids (rule V2)."""
    return validation.check_rule(_summary(spark, tables_dir), "V2")


def check_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option lists that break the contract (rule V3)."""
    return validation.check_rule(_summary(spark, tables_dir), "V3")


def check_cart_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart items that break the contract (rule V4)."""
    return validation.check_rule(_summary(spark, tables_dir), "V4")


def check_dataset_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count of collection ``summary``; fails when it is missing."""
    return validation.check_dataset_ready(_docs(spark, tables_dir), SUMMARY)


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every line of ``summary`` against the contract, write accepted
    and rejected lines as two partitions of one table in a single pass, and
    return the distinct violations read from the rejected lines."""
    checked = validation.check_lines(_summary(spark, tables_dir)).withColumn(
        "status", F.when(validation.has_violation(F.col("violations")), "rejected").otherwise("accepted")
    )
    out = fresh_dir(spark, "validated_events")
    checked.select("coll", "doc", "doc_id", "violations", "status").write.partitionBy(
        "status"
    ).parquet(out)
    rejected = spark.read.parquet(out).where(F.col("status") == "rejected")
    return validation.violation_rows(rejected)


# Projections and sinks -----------------------------------------------------

def land_events(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Parse ``summary`` documents once into the typed landing table,
    partitioned by event type; an existing table is left untouched.  It is the
    catalog table ``table``, or a new folder without a name."""
    lines = _summary(spark, tables_dir)
    if table:
        return ensure_landing_table(lines, table)
    path = fresh_dir(spark, "landing_events")
    write_landing_table(lines, path)
    return read_landing_table(spark, path)


def ensure_landing_table(lines: DataFrame, name: str) -> DataFrame:
    """The landing table ``name`` of the Spark catalog.  Only if it does not
    exist, it is created from JSON object lines; documents of one event type are
    brought together, so that each type has few files."""
    spark = lines.sparkSession
    if not spark.catalog.tableExists(name):
        # The hint also splits an event type that is too large for one task.
        grouped = _landing_rows(lines).hint("rebalance", "collection")
        grouped.write.mode("ignore").partitionBy("collection").option(
            "path", fresh_dir(spark, "landing_events")
        ).saveAsTable(name)
    return _declared(spark.table(name))


def write_landing_table(lines: DataFrame, path: str) -> None:
    """Write typed events of JSON object lines, partitioned by collection,
    only if nothing exists at ``path``."""
    _landing_rows(lines).write.mode("ignore").partitionBy("collection").parquet(path)


def _landing_rows(lines: DataFrame) -> DataFrame:
    # A partition value cannot hold the empty string (it reads back as NULL),
    # so empty event types are marked in a data column.
    typed = projection.typed_events(lines)
    return typed.withColumn("collection_empty", F.when(F.col("collection") == "", True))


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """The landing table with its declared column order."""
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("collection_empty", T.BooleanType())])
    return _declared(spark.read.schema(schema).parquet(path))


def _declared(table: DataFrame) -> DataFrame:
    collection = F.when(F.col("collection_empty"), F.lit("")).otherwise(F.col("collection"))
    return table.withColumn("collection", collection).select(*DECLARED_FIELDS)


def extract_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export nine fields of every ``summary`` object document as JSON
    lines to an output folder, and return the records."""
    records = projection.extract_records(_objects(spark, tables_dir, keep_decimals=True))
    out = fresh_dir(spark, "extract")
    written = write_json_lines(records, out, "record")
    if written == 0:
        return records.limit(0)
    return read_json_lines(spark, out, "record")


def write_json_lines(records: DataFrame, path: str, text_col: str) -> int:
    """Write one UTF-8 JSON text per line; write nothing when there are no
    records.  Returns the number of records written."""
    if records.isEmpty():
        return 0
    obs = Observation("written")
    records.observe(obs, F.count(F.lit(1)).alias("n")).select(text_col).write.text(path)
    written = int(obs.get["n"])
    log.info("wrote %d records to %s", written, path)
    return written


def read_json_lines(spark: SparkSession, path: str, text_col: str) -> DataFrame:
    """Records written by :func:`write_json_lines`, with their ``_id`` text."""
    lines = spark.read.text(path).withColumnRenamed("value", text_col)
    return lines.select(
        id_text(field(F.try_parse_json(F.col(text_col)), "_id")).alias("_id"), text_col
    )


def replay_events(spark: SparkSession, tables_dir: str, landing_table: str | None = None) -> DataFrame:
    """Replay every ``summary`` object document as a six-field keyless
    message: make sure the landing table exists, check the collection,
    publish, and return what was published.  Each export has its own landing
    table unless one is named; a later replay finds it and writes none."""
    docs = _docs(spark, tables_dir)
    table = landing_table or f"landing_events_{zlib.crc32(tables_dir.encode()):08x}"
    validation.require_dataset(docs, SUMMARY)
    ensure_landing_table(store.collection_lines(docs, SUMMARY), table)
    validation.check_table_ready(spark, table)
    messages = projection.replay_messages(store.object_documents(docs, SUMMARY, keep_decimals=True))
    topic_dir = fresh_dir(spark, "product_views")
    obs = Observation("replayed")
    topic_source.publish_to_folder(messages.observe(obs, F.count(F.lit(1)).alias("n")), topic_dir)
    log.info("replayed %d documents of %s to %s", int(obs.get["n"]), SUMMARY, topic_dir)
    return published_messages(spark, topic_dir)


def published_messages(spark: SparkSession, topic_dir: str) -> DataFrame:
    """(``_id``, ``message``) of records published to a topic folder."""
    text = F.col("value").cast("string")
    return spark.read.parquet(topic_dir).select(
        id_text(field(F.try_parse_json(text), "_id")).alias("_id"), text.alias("message")
    )


def _topic_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = topic_source.readable_messages(read_table(spark, tables_dir, "topic_messages"))
    ids = readable.select(id_text(field(F.col("j"), "_id")).alias("_id"))
    return ids.where(F.col("_id").isNotNull())


def replay_new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish only ``summary`` events whose ``_id`` is not yet on the
    topic, one message per id, and return what was published."""
    candidates = projection.replay_messages(_objects(spark, tables_dir, keep_decimals=True)).where(
        F.col("_id").isNotNull()
    )
    one_per_id = candidates.groupBy("_id").agg(F.min("message").alias("message"))
    on_topic = _topic_ids(spark, tables_dir).distinct()
    new = one_per_id.join(on_topic, "_id", "left_anti")
    topic_dir = fresh_dir(spark, "product_views")
    obs = Observation("sent")
    topic_source.publish_to_folder(new.observe(obs, F.count(F.lit(1)).alias("n")), topic_dir)
    log.info("sent %d new messages to %s", int(obs.get["n"]), topic_dir)
    return published_messages(spark, topic_dir)


def replay_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids only in the store or only on the topic."""
    store_ids = _objects(spark, tables_dir).select(F.col("doc_id").alias("_id")).where(
        F.col("_id").isNotNull()
    )
    return store_reports.replay_gap_report(store_ids, _topic_ids(spark, tables_dir))


# Reports -------------------------------------------------------------------

def count_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per collection of the store."""
    return store_reports.count_by_dataset(_docs(spark, tables_dir))


def sample_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-line preview of ``summary``."""
    return store_reports.sample_record(_objects(spark, tables_dir))


def field_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON types of each top-level field."""
    return store_reports.field_type_profile(_objects(spark, tables_dir))


def undeclared_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields the contract does not declare."""
    return store_reports.undeclared_field_report(_objects(spark, tables_dir))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on several lines: exact copies against changed versions."""
    return store_reports.duplicate_id_report(_objects(spark, tables_dir))


def event_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and devices per UTC day and event type."""
    return store_reports.event_type_daily_counts(_objects(spark, tables_dir))


def product_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product detail views and devices per product."""
    return store_reports.product_view_counts(_objects(spark, tables_dir))


def approx_distinct_devices_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewing devices per product."""
    return store_reports.approx_distinct_devices_per_product(_objects(spark, tables_dir))


def approx_daily_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active devices per UTC day."""
    return store_reports.approx_daily_devices(_objects(spark, tables_dir))


def device_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity summary per device."""
    return store_reports.device_activity(_objects(spark, tables_dir))


def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrer-to-page moves."""
    return store_reports.page_transition_counts(_objects(spark, tables_dir))


def store_currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout lines per shop, currency and price pattern."""
    return store_reports.store_currency_mix(_objects(spark, tables_dir))


# Graphs --------------------------------------------------------------------

def url_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of shop pages over the referrer-to-page move graph."""
    moves = store_reports.page_transition_counts(_objects(spark, tables_dir))
    edges = moves.select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
        F.col("moves").cast("double").alias("weight"),
    )
    return graph.page_rank(edges)


def device_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices grouped through shared email addresses (case and surrounding
    white space of emails ignored); each group is named by its smallest
    device_id."""
    j = F.col("j")
    dev, mail = field(j, "device_id"), field(j, "email_address")
    rows = _objects(spark, tables_dir).where(json_kind(dev) == "string").select(
        json_text(dev).alias("node"),
        F.when(json_kind(mail) == "string", F.lower(strip_space(json_text(mail)))).alias("key"),
    )
    links = rows.where(F.col("key").isNotNull() & (F.col("key") != "")).select("node", "key")
    groups = graph.connected_groups(rows.select("node"), links)
    return groups.select(F.col("node").alias("device_id"), F.col("label").alias("group_id"))


# Landing table merge ---------------------------------------------------------

def upsert_landing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the exported ``summary`` documents into the typed landing table
    by ``_id``: the landing table is first built from the same export, then
    the export is merged into it, which collapses each id to its newest
    version (largest time_stamp, then document text) and adds new ids.
    Rows without an ``_id`` are kept as they are."""
    path = fresh_dir(spark, "landing_events")
    write_landing_table(_summary(spark, tables_dir), path)
    landing = read_landing_table(spark, path)
    new_lines = _summary(spark, tables_dir)
    merged = merge_landing(landing, new_lines)
    out = fresh_dir(spark, "landing_events")
    merged.withColumn("collection_empty", F.when(F.col("collection") == "", True)).write.partitionBy(
        "collection"
    ).parquet(out)
    return read_landing_table(spark, out)


def merge_landing(landing: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The landing table after merging new JSON object lines by ``_id``.

    New versions are reduced to one per id with ``max_by`` (a partial
    aggregate, so an id exported very many times costs one row per task
    before the shuffle); existing rows of those ids are replaced.  Documents
    without an id are added unless the table has them already, so merging the
    same lines again changes nothing.
    """
    typed = projection.typed_events(new_lines)
    keyed = typed.where(F.col("_id").isNotNull())
    order = F.struct(F.coalesce("time_stamp", F.lit(-(2**63))), F.to_json(F.struct(*DECLARED_FIELDS)))
    newest = keyed.groupBy("_id").agg(F.max_by(F.struct(*DECLARED_FIELDS), order).alias("e")).select("e.*")
    unkeyed = typed.where(F.col("_id").isNull()).select(*DECLARED_FIELDS).exceptAll(
        landing.where(F.col("_id").isNull()).select(*DECLARED_FIELDS)
    )
    kept = landing.join(newest.select("_id"), "_id", "left_anti").select(*DECLARED_FIELDS)
    return kept.unionByName(newest.select(*DECLARED_FIELDS)).unionByName(unkeyed)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new products per device, scored by how often they were bought
    together with the products the device viewed, added or bought."""
    return recommend.recommend(_objects(spark, tables_dir))
