"""Builders of small raw tables for tests. All values are made up for the tests."""

from __future__ import annotations

from shortfall.sources.raw import HEADERS


def table(spark, name, rows, columns=None):
    """A raw table with every source column (null unless given) and src_line."""
    cols = columns or [c for c, _ in HEADERS[name]]
    data = []
    for i, r in enumerate(rows):
        data.append(tuple(r.get(c) for c in cols) + (r.get("src_line", i),))
    schema = ", ".join(f"`{c}` string" for c in cols) + ", src_line bigint"
    return spark.createDataFrame(data, schema)


def one(df, col):
    return [r[col] for r in df.collect()]
