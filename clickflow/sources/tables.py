"""Reading the Parquet tables a job works on, and scratch space for sinks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, staging tables and checkpoints go there so that they
    survive the loss of an executor.  A local session without the setting
    gets a fresh temporary folder (local mode has no other machine); a
    cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="clickflow-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def read_row_by_row(spark: SparkSession) -> Iterator[None]:
    """Parquet tables of large values are read one row at a time by the queries that
    run inside, not in batches of thousands of rows, which can exceed the memory."""
    setting = "spark.sql.parquet.enableVectorizedReader"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def written(df: DataFrame, label: str, group_bytes: int | None = None) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back, so that
    later steps read only the columns they need and compute nothing again.  Rows
    are read back in batches of at most a row group, so ``group_bytes`` bounds the
    memory that tables of large values need."""
    path = fresh_dir(df.sparkSession, label)
    options = {} if group_bytes is None else {"parquet.block.size": str(group_bytes)}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
