"""Session settings and the shared work folder."""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on; anything a cluster already sets wins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "shortfall", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above; the UI stays off. With ``master``
    None the master comes from ``spark-submit`` or the cluster's settings."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder; a cluster
    session without one is refused, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="shortfall-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def content_tag(*tables: DataFrame) -> str:
    """A short name for the tables' rows, in whatever order they come.

    State that is kept under it is never taken for that of changed tables.
    """
    sums = []
    for df in tables:
        row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()
        sums.append((sorted(df.columns), *map(str, row)))
    return hashlib.sha1(repr(sums).encode()).hexdigest()[:12]


def work_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A stable folder under the checkpoint root for tables derived from
    ``source_dir``: reruns over the same sources overwrite the same tables."""
    key = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/shortfall/{tag}/{purpose}"


ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers about 2 MB at a time, unless the session has a limit of its own.

    By default a batch has 10,000 rows, which for long texts takes tens of
    megabytes in every task, once in the JVM and once in the worker.
    """
    own = spark.conf.get(ARROW_BYTES, None)
    if own is None:
        spark.conf.set(ARROW_BYTES, str(1 << 21))
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(ARROW_BYTES)


_stages: list[tuple[SparkSession, str]] = []


@atexit.register
def _remove_stages() -> None:
    """Remove the stage folders that this process wrote, as it ends."""
    for spark, path in _stages:
        try:
            p = spark._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(p, True)
        except Exception:  # the session may be gone already; the folders then stay
            return


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the checkpoint
    root and return the table read back.

    This cuts the lineage like ``checkpoint()``: a lost executor recomputes
    from the written files, not from the raw sources. Unlike an eager
    checkpoint, which runs the plan a second time to write it unless the
    data is cached, the plan runs once; and later stages read only the
    columns they need, with filters pushed into the scan. The folder is
    removed when the process ends, as a lazy result may need it until then.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shortfall/stages/{purpose}-{uuid.uuid4().hex}"
    _stages.append((spark, path))
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_stages(spark: SparkSession, tables: list[DataFrame]) -> None:
    """Remove the folders of stage tables that no result needs any more."""
    for table in tables:
        folders = {os.path.dirname(f) for f in table.inputFiles()}
        for entry in [x for x in _stages if x[0] is spark and any(f.endswith(x[1].split(":", 1)[-1]) for f in folders)]:
            p = spark._jvm.org.apache.hadoop.fs.Path(entry[1])
            p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(p, True)
            _stages.remove(entry)
