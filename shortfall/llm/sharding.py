"""Reproducible shuffles: which shard a row lands in, and at which place.

Rows are numbered 0..n-1 by their id. A Feistel network permutes those
numbers; a value beyond n is permuted again until it falls below n (cycle
walking). The permuted number modulo the shard count is the shard, its
quotient the slot, so shard sizes differ by one row at most, slots have no
gaps, and where a row goes can be computed from its number alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.textscan import mix
from shortfall.llm.workers import map_batches
from shortfall.session import stage_table

_INDEX = (1 << 33) - 1  # monotonically_increasing_id keeps the row in its lower 33 bits


def permute(numbers: np.ndarray, n: int, seed: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0..n-1, applied to ``numbers``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[int], int]:
    """``df`` written in the order ``by`` with a column ``_row``, the first number of each written part, and the row count.

    A row's number is its part's first number plus the lower 33 bits of
    ``_row``. The driver sees one count per part.
    """
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by)
    staged = stage_table(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    counts = {r.part: r["count"] for r in staged.groupBy(F.shiftright("_row", 33).alias("part")).count().collect()}
    first, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        first.append(total)
        total += counts.get(part, 0)
    return staged, first, total


def shard_rows(df: DataFrame, by: list[str], shards: int, seed: int = 17) -> DataFrame:
    """``df`` with its columns and ``shard`` (int) and ``slot`` (long).

    ``by`` orders the rows before the shuffle. Rows equal in all of these
    columns may swap places among themselves; the result is the same set.
    An empty table gives an empty result. ``df`` has no ``shard``, ``slot`` or
    ``_row`` column.
    """
    staged, first, total = number_rows(df, by)
    starts = np.array(first, np.int64)

    def place(batches):
        for batch in batches:
            row = batch.column("_row").to_numpy()
            to = permute(starts[row >> 33] + (row & _INDEX), total, seed)
            rest = [batch.column(c) for c in batch.schema.names if c != "_row"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array((to % shards).astype(np.int32)), pa.array(to // shards)],
                [*(c for c in batch.schema.names if c != "_row"), "shard", "slot"],
            )

    fields = ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
    return staged.transform(map_batches, place, f"{fields}, shard int, slot long")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most.

    A null text counts as empty. ``size`` is its UTF-8 bytes plus one.
    ``grown_shard`` stays null: with another shard count rows move freely.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard_rows(docs, ["doc_id", "text_crc32", "size"], 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
