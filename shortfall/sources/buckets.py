"""Tables cut into buckets, of which an update rewrites only some.

A row's bucket is a hash of its key. Each update writes the buckets that it
changes to new folders, then commits a manifest, a small file that names every
bucket's current folder. Readers follow the newest manifest, so they see an
update whole or not at all, and what a stopped update left is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.sources.tables import _fs_path

Folders = dict[str, dict[str, str]]  # by table, then by bucket number


class BucketedTables:
    """The tables under ``root``. ``buckets`` holds for new ones; existing ones keep their number."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64) -> None:
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.last: int | None = None
        self.folders: Folders = {}
        fs, p = _fs_path(spark, f"{self.root}/manifests")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        numbers = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        if numbers:
            self.last = numbers[-1]
            text = spark.read.text(self._manifest(self.last), wholetext=True).first()[0]
            self.buckets, self.folders = (json.loads(text)[k] for k in ("buckets", "folders"))

    def _manifest(self, number: int) -> str:
        return f"{self.root}/manifests/{number:09d}.json"

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """Numbers of the buckets that hold the keys in the only column of ``keys``."""
        return sorted(r[0] for r in keys.select(self.bucket(keys.columns[0])).distinct().collect())

    def read(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The table, or those of its buckets; None if there are none."""
        folders = self.folders.get(table, {})
        chosen = folders.values() if buckets is None else [folders[str(b)] for b in buckets if str(b) in folders]
        return self.spark.read.parquet(*(f"{self.root}/{f}" for f in sorted(chosen))) if chosen else None

    def write(self, table: str, df: DataFrame, key: str) -> None:
        """Write the buckets that ``df`` makes up whole. Readers see them once they are committed."""
        out = f"{table}/{uuid.uuid4().hex}"
        df.withColumn("bucket", self.bucket(key)).repartition("bucket").sortWithinPartitions("bucket", key).write.partitionBy("bucket").parquet(f"{self.root}/{out}")
        fs, p = _fs_path(self.spark, f"{self.root}/{out}")
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        new = {n.removeprefix("bucket="): f"{out}/{n}" for n in names if n.startswith("bucket=")}
        self.folders = self.folders | {table: self.folders.get(table, {}) | new}

    def commit(self, number: int) -> None:
        """Make all buckets written so far current, as update ``number``. Fails if another writer has committed that number."""
        text = json.dumps({"buckets": self.buckets, "folders": self.folders}, indent=1)
        fs, draft = _fs_path(self.spark, f"{self.root}/manifests/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        final = _fs_path(self.spark, self._manifest(number))[1]
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"update {number} of {self.root} was committed by another writer")
        self.last = number
