"""Currency totals jobs over the topic and the result table.

Inputs: ``topic_messages`` (a batch read of the topic) and ``loaded_totals``
(the current contents of the result table ``currency_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import sales, totals
from clickflow.sources.tables import fresh_dir, read_table
from clickflow.sources.totals_table import (
    append_totals_folder,
    conform_totals,
    ensure_totals_folder,
    read_totals_folder,
    replace_totals_folder,
)
from clickflow.schemas import TOTALS_SCHEMA


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_totals(read_table(spark, tables_dir, "loaded_totals"))


def _appended(result: DataFrame, table: str | None) -> DataFrame:
    """The result table in folder ``table`` after appending to it; without a
    name, a new table in the shared folder."""
    spark = result.sparkSession
    table = table or fresh_dir(spark, "currency_totals")
    append_totals_folder(result, table)
    return spark.read.schema(TOTALS_SCHEMA).parquet(table)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced checkout lines with the event's epoch seconds."""
    topic = _topic(spark, tables_dir)
    parsed = sales.parse_checkouts(topic, F.col("value").cast("string"))
    items = sales.explode_checkout_items(parsed)
    return sales.price_lines(items, keep=["time_stamp"])


def currency_totals(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Job: read the whole topic once, total checkout sales per product and
    currency token, append them to the result table, and return the table.
    It is a Parquet folder; :func:`clickflow.sources.keyed_table.load_totals`
    is the SQL sink."""
    result = sales.currency_totals(_topic(spark, tables_dir))
    return _appended(result, table)


def currency_totals_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals of :func:`currency_totals` as a plan, without a sink."""
    return sales.currency_totals(_topic(spark, tables_dir))


def currency_totals_locale(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Currency totals reading each price by its decimal mark and grouping."""
    result = sales.currency_totals(_topic(spark, tables_dir), price_mode="locale")
    return _appended(result, table)


def currency_totals_dedup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Currency totals counting each message ``_id`` once."""
    result = sales.currency_totals_dedup(_topic(spark, tables_dir))
    return _appended(result, table)


def currency_totals_coerce_ids(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Currency totals reading digit-text product ids as numbers."""
    result = sales.currency_totals(_topic(spark, tables_dir), coerce_ids=True)
    return _appended(result, table)


def currency_totals_from_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency totals straight from the stored documents of ``summary``."""
    return sales.currency_totals_from_docs(read_table(spark, tables_dir, "event_docs"))


def cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced cart lines of kept checkout messages."""
    return sales.cart_lines(_topic(spark, tables_dir))


def write_totals_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the currency totals as Parquet files in a folder, replacing
    earlier output, and return the folder read back."""
    out = fresh_dir(spark, "totals_files")
    result = sales.currency_totals(_topic(spark, tables_dir))
    replace_totals_folder(result, out)
    return read_totals_folder(spark, out)


def ensure_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table after making sure it exists: the current table is
    kept exactly as it is; a missing one would be created empty."""
    table = fresh_dir(spark, "currency_totals")
    _loaded(spark, tables_dir).write.parquet(table)
    ensure_totals_folder(spark, table)
    return ensure_totals_folder(spark, table)


def upsert_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table after merging fresh totals by product_id.

    The fresh totals are written to a staging table, then merged with the
    current table into a new table version; the current table is never
    modified in place, so a failed load leaves it unchanged.
    """
    staging = fresh_dir(spark, "currency_totals_staging")
    replace_totals_folder(sales.currency_totals(_topic(spark, tables_dir)), staging)
    new = read_totals_folder(spark, staging)
    merged = totals.upsert_totals(_loaded(spark, tables_dir), new)
    table = fresh_dir(spark, "currency_totals")
    merged.write.parquet(table)
    return spark.read.schema(TOTALS_SCHEMA).parquet(table)


def accumulate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded totals plus the totals of the topic, one row per product."""
    new = sales.currency_totals(_topic(spark, tables_dir))
    result = totals.accumulate_totals(_loaded(spark, tables_dir), new)
    out = fresh_dir(spark, "currency_totals")
    replace_totals_folder(result, out)
    return read_totals_folder(spark, out)


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where freshly computed totals differ from the loaded ones."""
    computed = sales.currency_totals(_topic(spark, tables_dir))
    return totals.reconcile_totals(_loaded(spark, tables_dir), computed)


def top_products_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling products in each total column."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return totals.top_products_by_currency(
        sales.currency_totals(_topic(spark, tables_dir)), buckets=buckets
    )


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys of the result table that are NULL or repeated."""
    return totals.check_primary_key(_loaded(spark, tables_dir))


def read_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the result table, as stored."""
    return _loaded(spark, tables_dir)


def unlisted_currency_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout sales in currency tokens outside the 13 result columns."""
    return totals.unlisted_currency_sales(_lines(spark, tables_dir))


def daily_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkout sales per currency text."""
    return totals.daily_currency_totals(_lines(spark, tables_dir))


def price_mode_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency, lines whose price reads differently under the two rules."""
    return totals.price_mode_disagreements(_topic(spark, tables_dir))


def cart_option_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen product options in successful checkouts."""
    return totals.cart_option_counts(_topic(spark, tables_dir))


def cart_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in the same successful checkout cart."""
    return totals.cart_pair_counts(_topic(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quantiles per currency token."""
    return totals.approx_price_quantiles(_lines(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products making up at least 1% of successful checkout lines."""
    return totals.heavy_hitter_products(_lines(spark, tables_dir))
