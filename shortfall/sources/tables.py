"""Stage tables: write, check for completeness, and read back tolerantly.

Each write of a table goes to a new version folder inside the table's own, and
the newest complete version is the table. Spark's output committer writes
``_SUCCESS`` only when the whole job commits, so the remains of a stopped run
are never read, and the version before stays current. A DataFrame read earlier
keeps its version's files: the next run doesn't break it. Old versions are kept
until whoever owns the folder removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


VERSION = re.compile(r"v(\d{9})-[0-9a-f]+")


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders, complete or not, oldest first."""
    fs, p = _fs_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in names if VERSION.fullmatch(n))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder with the table's newest complete version, or ``path`` itself
    if it is a plain Parquet folder whose write committed."""
    path = path.rstrip("/")
    folders = [f"{path}/{v}" for v in reversed(_versions(spark, path))] + [path]
    return next((f for f in folders if path_exists(spark, f"{f}/_SUCCESS")), None)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose write job committed."""
    return current_version(spark, path) is not None


def write_table(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                sort_by: Sequence[str] | None = None) -> None:
    """Make ``df`` the newest version of the table at ``path`` (in a fixed column
    order, optionally sorted within files by its key)."""
    out = df.select(*columns) if columns else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    last = _versions(df.sparkSession, path)[-1:]
    number = int(VERSION.fullmatch(last[0]).group(1)) + 1 if last else 1
    out.write.parquet(f"{path.rstrip('/')}/v{number:09d}-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed stage table; a missing or partial one is an error."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(version)


def read_optional_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stage table in a fixed schema: absent or partial gives zero rows,
    a missing column comes back null, extra columns are dropped, and present
    columns are cast to the expected type."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(version)
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
