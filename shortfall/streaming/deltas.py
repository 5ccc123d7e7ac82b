"""Exactly-once micro-batch deltas for Structured Streaming.

A streaming job here reads new source files with ``readStream``, turns each
micro-batch into *partial aggregates* with ordinary DataFrame code inside
``foreachBatch``, and writes them to ``<sink>/epoch=<id>``. Spark's offset
and commit logs (in the checkpoint location) replay an interrupted batch
with exactly the same input, and the batch overwrites its own epoch folder,
so a restart neither loses nor double-counts rows. The current result is
the merge of all committed epochs, which is a plain aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shortfall.sources.tables import is_complete


def epoch_path(sink_dir: str, epoch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/epoch={epoch_id:09d}"


def committed_epochs(spark: SparkSession, sink_dir: str) -> list[str]:
    """Paths of the epoch folders whose write committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(sink_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths = []
    for st in fs.listStatus(root):
        p = st.getPath()
        if re.fullmatch(r"epoch=\d+", p.getName()) and is_complete(spark, p.toString()):
            paths.append(p.toString())
    return sorted(paths)


def read_deltas(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All committed partial aggregates (no rows when none exist)."""
    paths = committed_epochs(spark, sink_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_to_end(
    stream: DataFrame,
    partials: Callable[[DataFrame], DataFrame],
    sink_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Process every file available now, one epoch folder per micro-batch,
    and wait for the stream to finish."""

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        partials(batch).write.mode("overwrite").parquet(epoch_path(sink_dir, epoch_id))

    q = (
        stream.writeStream.foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
