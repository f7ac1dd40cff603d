"""Making this package importable by the Python workers of executors.

Jobs that run Python inside tasks (Arrow-batched UDFs, ``mapInPandas``,
stateful stream functions) need ``clickflow`` on the executors.  The package
is zipped once per application into the shared folder and registered with
``SparkContext.addPyFile``, the standard way to ship Python code.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from clickflow.sources.tables import fresh_dir

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    root = Path(__file__).resolve().parents[1]
    folder = fresh_dir(spark, "pyfiles")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    if "://" in folder:
        # The shared folder is not on this machine's file system; build the
        # archive on the driver, from where addPyFile serves it to executors.
        folder = tempfile.mkdtemp(prefix="clickflow-pyfiles-")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "clickflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for path in sorted(root.rglob("*")):
            if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
                z.write(path, Path(root.name) / path.relative_to(root))
    sc.addPyFile(archive)
    _shipped.add(app)
