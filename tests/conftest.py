"""Shared fixtures: a local Spark session and the test table folders.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def topic_frame(spark, values, timestamps=None):
    """A topic read made of the given message texts (None for a null value),
    one partition, offsets from 0."""
    import datetime as dt

    base = dt.datetime(2020, 6, 4, 10, 0, 0)
    rows = []
    for i, v in enumerate(values):
        ts = timestamps[i] if timestamps else base + dt.timedelta(seconds=i)
        rows.append((None, None if v is None else v.encode("utf-8"), "product_views", 0, i, ts, 0))
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    return spark.createDataFrame(rows, schema)


def docs_frame(spark, docs, coll="summary"):
    """An event store export of the given document texts."""
    return spark.createDataFrame([(coll, d) for d in docs], "coll string, doc string")
