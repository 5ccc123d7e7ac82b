"""Making this package importable in Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import shortfall

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send the package's source to all executors, once per application.

    Functions that run in workers then load as modules, whose vocabularies and
    tables live as long as the worker process. Packages sent with ``--py-files``
    or installed on the machines are the same files, so this does no harm there.
    """
    app = spark.sparkContext.applicationId
    if app in _sent:
        return
    root = os.path.dirname(os.path.abspath(shortfall.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="shortfall-"), "shortfall_package.zip")
    with zipfile.ZipFile(path, "w") as z:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("shortfall", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(path)
    _sent.add(app)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers, which give back a finished task's memory."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()  # what NumPy and Python have freed

    send_package(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)
