"""Reports over a topic read: positions, lateness and time_stamp health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.json import field, is_int64, repeated_keys_allowed
from clickflow.functions.time import epoch_day
from clickflow.sources.topic import decode_messages, message_status


def topic_offset_ranges(topic: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset range, missing positions
    and the producer time span."""
    return topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).select(
        "topic", "partition", "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("gaps"),
        "first_time", "last_time",
    )


def message_event_seconds(topic: DataFrame) -> DataFrame:
    """Messages whose value is an object with ``time_stamp`` a JSON integer
    above 0, with that value and the producer timestamp."""
    schema = T.StructType([T.StructField("time_stamp", T.LongType())])
    parsed = decode_messages(topic, schema, ["timestamp"])
    return parsed.select("timestamp", F.col("m.time_stamp").alias("time_stamp")).where(
        F.col("time_stamp") > 0
    )


def late_message_report(topic: DataFrame, lateness_seconds: float = 86400.0) -> DataFrame:
    """Per UTC event day: messages, how many arrived more than
    ``lateness_seconds`` after their event time, how many before it, and the
    largest delay in seconds."""
    timed = message_event_seconds(topic)
    delay = (F.unix_micros("timestamp") / F.lit(1e6)) - F.col("time_stamp").cast("double")
    return timed.select(epoch_day(F.col("time_stamp")).alias("day"), delay.alias("delay")).groupBy(
        "day"
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > F.lit(lateness_seconds)).alias("late"),
        F.count_if(F.col("delay") < 0).alias("negative"),
        F.max("delay").alias("max_delay"),
    )


def time_stamp_reason(value) -> F.Column:
    """Why the currency job drops a message for its time_stamp, or 'ok'."""
    j = F.try_parse_json(value.cast("string"))
    ts = field(j, "time_stamp")
    return (
        F.when(message_status(value).isNotNull(), "unparseable")
        .when(ts.isNull(), "absent")
        .when(F.is_variant_null(ts), "null")
        .when(~is_int64(ts), "not_integer")
        .when(F.try_variant_get(ts, "$", "bigint") <= 0, "non_positive")
        .otherwise("ok")
    )


def invalid_time_report(topic: DataFrame) -> DataFrame:
    """Message counts by the reason their time_stamp is kept or dropped."""
    return repeated_keys_allowed(topic).groupBy(time_stamp_reason(F.col("value")).alias("reason")).agg(
        F.count(F.lit(1)).alias("messages")
    )
