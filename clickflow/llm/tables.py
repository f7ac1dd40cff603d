"""Intermediate tables and ordered running totals shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.tables import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then start from files every executor can reach: nothing is
    computed twice, a lost executor costs no earlier step, and the planner
    knows the table's true size when it chooses how to join it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that are not in ``dropped (doc_id, text_hash)``."""
    return _matched(documents, dropped, "left_anti")


def only(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents that are in ``chosen (doc_id, text_hash)``."""
    return _matched(documents, chosen, "left_semi")


def _matched(documents: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """A doc_id can be null or name several texts, so the text counts too."""
    keys = rows.select(rows["doc_id"].alias("of_id"), rows["text_hash"].alias("of_text"))
    same = documents["doc_id"].eqNullSafe(keys["of_id"]) & (F.xxhash64(documents["text"]) == keys["of_text"])
    return documents.join(keys, same, how)


def running_totals(
    rows: DataFrame, within: list[str], bucket: str, order: list[str], measure: str
) -> DataFrame:
    """Add ``rank_before`` and ``total_before``: how many rows precede each
    row, and their sum of ``measure``, in the order ``(bucket, *order)``
    inside the groups ``within``.

    Only rows of one bucket are ever sorted together, so a group of any size
    is spread over its buckets; the totals of earlier buckets come from a
    table with one row per bucket.  ``rows`` should be a stored table, as it
    is read twice.
    """
    keys = [*within, bucket]
    sums = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(measure).alias("s"))
    earlier = Window.partitionBy(*within).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = stored(
        sums.select(
            *[F.col(k).alias(f"at_{k}") for k in keys],
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start_rank"),
            F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("start_total"),
        ),
        "bucket_totals",
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    ranked = rows.withColumns(
        {
            "rank_before": F.row_number().over(inside).cast("long") - 1,
            "total_before": F.sum(measure).over(inside.rowsBetween(Window.unboundedPreceding, 0))
            - F.col(measure),
        }
    )
    condition = F.lit(True)
    for k in keys:
        condition = condition & ranked[k].eqNullSafe(starts[f"at_{k}"])
    return ranked.join(starts, condition).select(
        *rows.columns,
        (F.col("rank_before") + F.col("start_rank")).alias("rank_before"),
        (F.col("total_before") + F.col("start_total")).alias("total_before"),
    )
