"""Exact top-k inner-product search with vector-approximation files.

Beside the exact vectors stands a small file of cells, one byte a component. A
scan of the cells bounds every score from below and from above. The kth best
lower bound of a query rules out all vectors whose upper bound stays under it.
Exact vectors are then read in the order of their bounds: first the most
promising, and after them only those whose bound still reaches the kth result.

Queries go through in blocks that fit in memory; vectors stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.llm.graph import by_id
from shortfall.llm.workers import map_batches
from shortfall.session import remove_stages, stage_table

QUERIES_PER_BLOCK = 2048
_ROWS_AT_ONCE = 4096


class Queries:
    """A block of queries, by the length of their vectors."""

    def __init__(self, rows: pa.Table) -> None:
        size = pc.list_value_length(rows.column("vector")).to_numpy()
        self.by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(size).tolist():
            part = rows.filter(pa.array(size == width)).sort_by("vec_id")
            data = part.column("vector").combine_chunks().flatten().to_numpy()
            self.by_width[width] = part.column("vec_id").to_numpy(), data.reshape(-1, width)


def to_cells(vectors: DataFrame, low: int, step: int) -> DataFrame:
    """``vec_id, cells``: for every component the number of its interval, ``step`` wide and counted from ``low``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            data = ((lists.flatten().to_numpy() - low) // step).astype(np.uint8).tobytes()
            edge = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy())).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([data[a:b] for a, b in zip(edge, edge[1:])], pa.binary())], ["vec_id", "cells"])

    return vectors.transform(map_batches, run, "vec_id long, cells binary")


def _bounds(batch: pa.RecordBatch, queries: Queries, low: int, step: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids, and their scores' lower and upper bounds as matrices; a query's own vector gets none."""
    for a in range(0, batch.num_rows, _ROWS_AT_ONCE):
        part = batch.slice(a, _ROWS_AT_ONCE)
        size = pc.binary_length(part.column("cells")).to_numpy()
        for width in set(np.unique(size).tolist()) & queries.by_width.keys():
            rows = part.filter(pa.array(size == width))
            ids, asked = rows.column("vec_id").to_numpy(), queries.by_width[width]
            cells = np.frombuffer(b"".join(rows.column("cells").to_pylist()), np.uint8).reshape(-1, width)
            query = asked[1].astype(np.float64)
            middle = query @ (low + step * cells.astype(np.float64) + (step - 1) / 2).T
            spread = np.abs(query).sum(axis=1, keepdims=True) * (step - 1) / 2 + np.abs(middle) * 1e-12 + 1e-6
            lower, upper = middle - spread, middle + spread
            lower[asked[0][:, None] == ids] = upper[asked[0][:, None] == ids] = -np.inf
            yield asked[0], ids, lower, upper


def sure_scores(cells: DataFrame, queries: Queries, k: int, low: int, step: int) -> dict[int, float]:
    """For each query a score that its kth best vector reaches for certain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            for asked, _, lower, _ in _bounds(batch, queries, low, step):
                key = asked[0]  # one entry for all queries of a length
                lower = np.hstack([best[key], lower]) if key in best else lower
                best[key] = -np.partition(-lower, k - 1, axis=1)[:, :k] if lower.shape[1] > k else lower
        for asked, _ in queries.by_width.values():
            if asked[0] in best:
                found = best[asked[0]]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, found.shape[1])), pa.array(found.ravel())], ["query_id", "score"])

    found = cells.transform(map_batches, run, "query_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    return {r.query_id: r.score for r in found.withColumn("place", place).where(F.col("place") == k).collect()}


def candidates(cells: DataFrame, queries: Queries, sure: dict[int, float], low: int, step: int) -> DataFrame:
    """``query_id, vec_id, bound`` for all vectors that may be among a query's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, _, upper in _bounds(batch, queries, low, step):
                least = np.array([sure.get(q, -np.inf) for q in asked.tolist()])
                q, v = np.nonzero((upper >= least[:, None]) & (upper > -np.inf))
                yield pa.RecordBatch.from_arrays([pa.array(asked[q]), pa.array(ids[v]), pa.array(upper[q, v])], ["query_id", "vec_id", "bound"])

    return cells.transform(map_batches, run, "query_id long, vec_id long, bound double")


def exact_scores(vectors: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """``query_id, vec_id, score`` for pairs of a written table; each exact vector is read once for all of its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for vec, vector, asking in zip(*(batch.column(c) for c in ("vec_id", "vector", "asking"))):
                data, asking = vector.values.to_numpy(), asking.values.to_numpy()
                ids, matrix = queries.by_width[len(data)]
                out += zip(asking.tolist(), [vec.as_py()] * len(asking), (matrix[np.searchsorted(ids, asking)] @ data).tolist())
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["query_id", "vec_id", "score"])

    wanted = stage_table(pairs.groupBy("vec_id").agg(F.collect_list("query_id").alias("asking")), "wanted")
    read = by_id(vectors, wanted, "vec_id", longs=pairs.count())
    return stage_table(read.transform(map_batches, run, "query_id long, vec_id long, score long"), "scores")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest inner products.

    Both tables hold ``vec_id`` (long, unique) and ``vector`` (array<long>,
    no nulls). A query never finds itself, ties go to the smaller id, and a
    query meets only vectors of its own length. With fewer than ``k`` others it
    gets them all; with none it has no rows.
    """
    # of equal vectors only the first can be found, and one more where a query is among them
    same = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    exact = stage_table(vectors.select("vec_id", "vector", same.alias("same")).where(F.col("same") <= k + 1).drop("same"), "exact-vectors")
    low, high = exact.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        return exact.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    step = (high - low) // 256 + 1
    cells = stage_table(to_cells(exact, low, step), "vector-cells")
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    best = lambda order: F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    found = []
    for block in range(blocks):
        asked = Queries(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow())
        near = candidates(cells, asked, sure_scores(cells, asked, k, low, step), low, step)
        near = stage_table(near.withColumn("place", best([F.desc("bound"), "vec_id"])), "candidates")
        first = exact_scores(exact, near.where(F.col("place") <= 2 * k), asked)
        kth = first.withColumn("place", best([F.desc("score")])).where(F.col("place") == k).select("query_id", F.col("score").alias("kth"))
        # at most one row for each query of the block
        open_ = near.where(F.col("place") > 2 * k).join(F.broadcast(kth), "query_id", "left").where("kth is null or bound >= kth")
        found += [first, exact_scores(exact, stage_table(open_.select("query_id", "vec_id"), "open"), asked)]
        remove_stages(vectors.sparkSession, [near])
    scores = found[0]
    for more in found[1:]:
        scores = scores.union(more)
    return scores.withColumn("rank", best([F.desc("score"), "vec_id"])).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components count in steps of 1/256. Vectors that are null or hold a null or
    non-finite component take no part, neither do empty ones.
    """
    return top_k(*embedding_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")), 5)


def embedding_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vectors that take part, in whole numbers, and those of them that are queries."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = (
        embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
        .where(F.col("vec_id").isNotNull() & (F.size("x") > 0) & F.forall("x", finite))
        .select("vec_id", F.transform("x", lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    )
    return vectors, vectors.where(F.col("vec_id") % 50 == 0)
