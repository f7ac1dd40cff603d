"""The event store: collections of event documents.

A live store is read with the MongoDB Spark connector; an export of it is a
table of ``(coll, doc)`` lines, one relaxed extended-JSON document per line.
Both end up as the same ``(coll, doc)`` DataFrame, which every job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.json import doc_id, looks_like_object, with_parsed


def read_collection(
    spark: SparkSession,
    connection_uri: str,
    database: str,
    collection: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a live collection with the MongoDB connector as ``(coll, doc)``.

    The connector's ``outputExtendedJson`` option keeps object ids and dates
    as extended JSON, so the documents match an export line for line.
    """
    reader = (
        spark.read.format("mongodb")
        .option("connection.uri", connection_uri)
        .option("database", database)
        .option("collection", collection)
        .option("outputExtendedJson", "true")
        .schema("doc string")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.lit(collection).alias("coll"), "doc")


def collection_lines(event_docs: DataFrame, collection: str = "summary") -> DataFrame:
    """Lines of one collection, compared exactly."""
    return event_docs.where(F.col("coll") == F.lit(collection))


def parsed_documents(
    event_docs: DataFrame, collection: str = "summary", keep_decimals: bool = False
) -> DataFrame:
    """Lines of one collection with the document parsed as a Variant ``j``
    and ``is_object`` telling whether it is a JSON object."""
    lines = with_parsed(collection_lines(event_docs, collection).select("coll", "doc"), keep_decimals=keep_decimals)
    return lines.withColumn("is_object", F.col("j").isNotNull() & looks_like_object(F.col("doc")))


def object_documents(
    event_docs: DataFrame, collection: str = "summary", keep_decimals: bool = False
) -> DataFrame:
    """Lines of one collection that are JSON objects, with ``doc_id``.
    Projections that write JSON again set ``keep_decimals``, so that 5.0 does
    not turn into the integer 5."""
    return (
        parsed_documents(event_docs, collection, keep_decimals)
        .where("is_object")
        .withColumn("doc_id", doc_id(F.col("j")))
    )
