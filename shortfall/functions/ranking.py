"""Global ranks without a single-task window.

An unpartitioned window sorts the whole input in one task. Instead, values
are cut into range buckets (fixed log-scale buckets for the exact rank,
bounds from an approximate quantile sketch for the approximate one); bucket
sizes and their running offsets form a table of at most a few thousand rows,
and only the rows of one bucket are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
SKETCH_ACCURACY = 100_000


def _bounds(values: DataFrame, value: str, buckets: int) -> Column:
    """Sorted distinct bucket bounds (as doubles), an array-valued scalar subquery."""
    qs = [i / buckets for i in range(1, buckets)]
    v = F.col(value).cast("double")
    return values.select(F.sort_array(F.array_distinct(F.percentile_approx(v, qs, SKETCH_ACCURACY))).alias("b")).scalar()


def _count_below(bounds: Column, v: Column) -> Column:
    """How many bounds are strictly below ``v``. Subqueries may not sit inside
    lambda functions, so this merges ``v`` into the sorted bounds and reads
    its position instead of filtering."""
    return F.array_position(F.sort_array(F.array_union(bounds, F.array(v))), v) - 1


def value_bucket(v: Column, per_octave: int = 16) -> Column:
    """A fixed, monotone bucket of a value on a signed log scale.

    Needs no pass over the data, never decreases as the value grows, and
    spreads values that differ by orders of magnitude (claim totals do) over
    many buckets.
    """
    d = v.cast("double")
    mag = F.floor(F.log2(F.lit(1.0) + F.abs(d)) * per_octave)
    return F.when(d < 0, -mag - 1).otherwise(mag).cast("long")


def tie_averaged_percentile(df: DataFrame, key: str, value: str, out: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ascending percentile rank with ties averaged.

    For ``n`` rows, a value's percentile is the mean of the 1-based ranks its
    ties occupy, divided by ``n``: totals 10, 20, 20, 30 give 0.25, 0.625,
    0.625 and 1.0. ``df`` has one row per ``key``; null values are dropped.

    Distinct values are counted (ties collapse to one row), placed in fixed
    log-scale buckets, and ranked within their bucket; each bucket's offset
    comes from a table with one row per non-empty bucket, whose grand total
    is also ``n``. ``buckets`` sets the buckets per doubling of the value.
    """
    rows = df.select(key, value).where(F.col(value).isNotNull())
    hist = rows.groupBy(value).agg(F.count("*").alias("_ties")).withColumn(
        "_bucket", value_bucket(F.col(value), max(1, buckets // 16))
    )
    offsets = (
        hist.groupBy("_bucket")
        .agg(F.sum("_ties").alias("_in_bucket"))
        .select(
            "_bucket",
            F.coalesce(
                F.sum("_in_bucket").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_before"),
            F.sum("_in_bucket").over(Window.partitionBy()).alias("_n"),
        )
    )
    w = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("_upto", F.sum("_ties").over(w))
        # One row per non-empty bucket: a small, bounded broadcast.
        .join(F.broadcast(offsets), "_bucket")
        .select(
            value,
            ((F.col("_before") + F.col("_upto") - F.col("_ties") + (F.col("_ties") + 1) / 2.0) / F.col("_n")).alias(out),
        )
    )
    return rows.join(ranked, value).select(key, value, out)


def approx_tie_averaged_percentile(
    df: DataFrame, key: str, value: str, out: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Approximate version of :func:`tie_averaged_percentile` with no sort at all.

    Each value falls in either a bound itself (exact: ties share the bucket)
    or the open interval between two bounds; its percentile is the bucket
    midpoint. The error is at most half a bucket's share of the rows, which
    the sketch keeps near ``1 / (2 * buckets)``, and the result never
    decreases as the value grows.
    """
    rows = df.select(key, value).where(F.col(value).isNotNull())
    n = rows.select(F.count("*")).scalar()
    bounds = _bounds(rows, value, buckets)
    v = F.col(value).cast("double")
    idx = 2 * _count_below(bounds, v) + F.when(F.array_contains(bounds, v), 1).otherwise(0)
    placed = rows.withColumn("_idx", idx)
    sizes = placed.groupBy("_idx").agg(F.count("*").alias("_c"))
    sizes = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_c").over(Window.orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # At most 2 * buckets + 1 rows.
    return placed.join(F.broadcast(sizes), "_idx").select(
        key, value, ((F.col("_before") + (F.col("_c") + 1) / 2.0) / n).alias(out)
    )
