"""The message topic: reading it, decoding message values, and setting
aside values that are not JSON objects.

A topic read gives the Kafka source's columns ``key, value, topic,
partition, offset, timestamp, timestampType``.  Any DataFrame with those
columns works, so a topic exported to Parquet runs through the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.json import is_json, looks_like_object, parse_typed, with_parsed
from clickflow.schemas import MESSAGE_SCHEMA


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Bounded batch read of a whole topic, from the earliest offset by default."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming read of a topic, from the earliest offset by default."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def value_text(value: Column) -> Column:
    """Message value as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_messages(
    topic: DataFrame, schema: T.StructType = MESSAGE_SCHEMA, keep: list[str] | None = None
) -> DataFrame:
    """Parse message values against a fixed schema into the struct ``m``.

    A value of the wrong type is NULL for that field alone, also inside
    lists; a malformed or non-object value gives all fields NULL.
    """
    return parse_typed(topic, F.col("value").cast("string"), schema, keep)


def parse_messages(topic: DataFrame, schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """One row per message: its position and the typed message fields."""
    return decode_messages(topic, schema, ["partition", "offset"]).select(
        "partition", "offset", *[F.col("m")[f.name].alias(f.name) for f in schema.fields]
    )


def message_status(value: Column) -> Column:
    """Why a message value is not a readable JSON object, or NULL when it is:
    'null_value', 'empty', 'not_json' or 'not_object'."""
    text = value.cast("string")
    return (
        F.when(value.isNull(), "null_value")
        .when(~F.is_valid_utf8(text), "not_json")
        .when(F.regexp_like(text, F.lit(r"^[ \t\r\n]*$")), "empty")
        .when(~is_json(text), "not_json")
        .when(~looks_like_object(text), "not_object")
    )


def quarantine_bad_messages(topic: DataFrame) -> DataFrame:
    """Messages whose value is not a readable JSON object, with the reason."""
    return (
        topic.select(
            "topic", "partition", "offset",
            message_status(F.col("value")).alias("reason"),
            value_text(F.col("value")).alias("value_text"),
        )
        .where(F.col("reason").isNotNull())
    )


def readable_messages(topic: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, with the value parsed as a Variant."""
    parsed = with_parsed(topic.withColumn("value_text", F.col("value").cast("string")), "value_text")
    return parsed.where(F.col("j").isNotNull() & looks_like_object(F.col("value_text")))


def as_topic_records(messages: DataFrame, topic: str, value_col: str = "message") -> DataFrame:
    """Messages as keyless topic records: ``key`` NULL, ``value`` UTF-8 bytes."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(value_col), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_to_kafka(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str = "product_views",
    value_col: str = "message",
    options: dict[str, str] | None = None,
) -> None:
    """Send each message as a keyless record; every task produces its own
    partition of the messages in parallel."""
    writer = (
        as_topic_records(messages, topic, value_col).drop("topic").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_to_folder(
    messages: DataFrame, path: str, topic: str = "product_views", value_col: str = "message"
) -> None:
    """Append keyless topic records to a Parquet folder standing in for a
    topic (for tests and for hand-over to another system)."""
    as_topic_records(messages, topic, value_col).write.mode("append").parquet(path)
