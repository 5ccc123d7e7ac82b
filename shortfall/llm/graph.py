"""Connected components of a table of links, and joins on sets of row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.session import stage_table

BROADCAST_LONGS = 10_000_000  # 80 MB of values


def by_id(df: DataFrame, ids: DataFrame, on: str, how: str = "inner", longs: int | None = None) -> DataFrame:
    """Join ``df`` with a written table that is broadcast only up to ``BROADCAST_LONGS`` values.

    ``longs`` is the number of values in ``ids``; by default four for each row.
    Beyond the limit Spark picks the join.
    """
    longs = 4 * ids.count() if longs is None else longs
    return df.join(F.broadcast(ids) if longs <= BROADCAST_LONGS else ids, on, how)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), with the component's smallest node.

    Each round links all larger neighbours of a node, then all smaller ones, to
    the smallest; the tables only shrink, and chains halve. Neighbour lists are
    never gathered: a node's smallest neighbour is an aggregate.
    """

    def towards_least(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")).toDF("u", "v") if larger else edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        near = both.join(least, "u")
        if larger:
            out = near.where("v > u").select("v", "m")
        else:
            out = near.select("v", "m").union(least.select("u", "m"))
        return out.toDF("a", "b").where("a <> b").distinct()

    state, edges = None, stage_table(links.select("a", "b").where("a <> b").distinct(), "links")
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        state, edges = now, stage_table(towards_least(towards_least(edges, True), False), "links")
