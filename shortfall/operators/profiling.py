"""Profiling the raw tables and discovering how they join.

Most of these work on the *long* form of a table, one row per
``(column, value, src_line)`` made by ``unpivot``; a per-column question
then becomes an ordinary grouped aggregation, and all columns are answered
in one pass instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.functions.scans import first_values, number_filter, numbers_within
from shortfall.session import stage_table
from shortfall.sources.raw import HEADERS

SAMPLE_VALUE_LIMIT = 5
URL_SCAN_LIMIT = 100

# A link whose query names an id.
ID_LINK = r"(?i)[?&][a-z_]*id="
# What makes a shared column a join key: enough values, few rows for each, and
# most values of one side found on the other.
KEY_MIN_VALUES = 20
KEY_MAX_ROWS_PER_VALUE = 100
KEY_MIN_SHARED = 0.5

LICENSE_LINK_MARKER = "licid="


def source_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "src_line"]


def long_values(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, value, src_line)`` for every cell, values as text."""
    cols = list(columns) if columns is not None else source_cols(df)
    wide = df.select("src_line", *[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot("src_line", cols, "column_name", "value").select(
        F.lit(table).alias("table_name"), "column_name", "value", "src_line"
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows (repeats included) and the share of nulls.

    One aggregate per table counts every column's nulls at once; empty
    strings are not missing; an empty table has ratio 0.
    """
    parts = []
    for name, df in tables.items():
        cols = source_cols(df)
        agg = df.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = agg.unpivot("_n", cols, "column_name", "_missing")
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("_n").alias("row_count"),
                F.coalesce(F.try_divide(F.col("_missing").cast("double"), F.col("_n")), F.lit(0.0)).alias("missing_ratio"),
            )
        )
    return _union(parts)


def first_distinct_values(df: DataFrame, table: str, limit: int = SAMPLE_VALUE_LIMIT) -> DataFrame:
    """The first ``limit`` distinct non-null values of each column, by the
    smallest ``src_line`` each value first appears at. Each task sends that many
    values a column, not all distinct cells."""
    firsts = first_values(df, source_cols(df), limit).groupBy("column_name", "value").agg(F.min("first_line").alias("first_line"))
    w = Window.partitionBy("column_name").orderBy("first_line", "value")
    return (
        firsts.withColumn("ordinal", F.row_number().over(w).cast("int"))
        .where(F.col("ordinal") <= limit)
        .select(F.lit(table).alias("table_name"), "column_name", "ordinal", "value")
    )


def profile_sample_values(tables: Mapping[str, DataFrame], limit: int = SAMPLE_VALUE_LIMIT) -> DataFrame:
    return _union([first_distinct_values(df, name, limit) for name, df in tables.items()])


def _column_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Schema metadata: table, column, its source header and position."""
    rows = []
    for name, df in tables.items():
        headers = dict(HEADERS.get(name, ()))
        for pos, c in enumerate(source_cols(df)):
            rows.append((name, c, headers.get(c), pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, source_header string, position int")


def candidate_join_columns(tables: Mapping[str, DataFrame], min_values: int = KEY_MIN_VALUES) -> DataFrame:
    """Flag every column that could serve as a join key, by what it holds.

    A column is a candidate if it tells rows apart and a column of another
    table shares most values of the smaller side, or if its values are links
    that name an id. ``best_shared`` is the largest such share.
    """
    cells = _union([long_values(df, name) for name, df in tables.items()])
    key = ["table_name", "column_name"]
    values = stage_table(
        cells.select(*key, T.blank_to_null("value").alias("value")).where("value is not null").groupBy(*key, "value").agg(F.count("*").alias("n")),
        "column-values",
    )
    counts = values.groupBy(*key).agg(
        F.count("*").alias("distinct_values"), F.sum("n").alias("filled"), F.bool_or(F.col("value").rlike(ID_LINK)).alias("has_id_link")
    )
    tells = counts.where((F.col("distinct_values") >= min_values) & (F.col("filled") <= KEY_MAX_ROWS_PER_VALUE * F.col("distinct_values")))
    # a value lies in as many places as there are columns, at most
    places = values.groupBy("value").agg(F.collect_list(F.struct(*key)).alias("places")).where(F.size("places") > 1)
    pairs = places.select(F.explode("places").alias("x"), "places").select("x", F.explode("places").alias("y")).where("x.table_name <> y.table_name")
    shared = pairs.groupBy("x", "y").agg(F.count("*").alias("shared"))
    sized = lambda side: tells.select(F.struct(*key).alias(side), F.col("distinct_values").alias(f"{side}_values"))
    best = (
        shared.join(sized("x"), "x").join(sized("y"), "y")
        .groupBy("x.table_name", "x.column_name")
        .agg(F.max(F.col("shared") / F.least("x_values", "y_values")).alias("best_shared"))
    )
    links = F.coalesce("has_id_link", F.lit(False))
    return (
        _column_catalog(values.sparkSession, tables)
        .join(counts, key, "left")
        .join(best, key, "left")
        .select(*key, "source_header", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), F.coalesce("best_shared", F.lit(0.0)).alias("best_shared"), links.alias("has_id_link"))
        .withColumn("is_candidate", F.col("has_id_link") | (F.col("best_shared") >= KEY_MIN_SHARED))
    )


def _distinct_stripped(df: DataFrame, table: str) -> DataFrame:
    """Each column's distinct stripped values; blank ones count as ``""``.

    Stripping a text costs far more than looking at its ends, so only texts with
    white space there are stripped. The value is never null: Spark would look for
    nulls before a join, and work out every cell once more for that.
    """
    value, white = F.col("value"), lambda c: c.isin(*T.WS_CHARS)
    stripped = F.when(white(F.left(value, F.lit(1))) | white(F.right(value, F.lit(1))), T.strip(value)).otherwise(value)
    return long_values(df, table).where("value is not null").select("column_name", F.coalesce(stripped, F.lit("")).alias("value")).distinct()


def column_overlap_matrix(left: DataFrame, right: DataFrame) -> DataFrame:
    """For every (left column, right column) pair, how many distinct stripped
    non-blank values they share; pairs sharing nothing report 0.

    Values are made distinct per column before the join, so a value joins at
    most (left columns x right columns) times however often it repeats.
    """
    spark = left.sparkSession
    lv = _distinct_stripped(left, "left").withColumnRenamed("column_name", "left_column")
    rv = _distinct_stripped(right, "right").withColumnRenamed("column_name", "right_column")
    shared = lv.join(rv, "value").groupBy("left_column", "right_column").agg(F.count_if(F.col("value") != "").alias("shared"))
    pairs = spark.createDataFrame(
        [(lc, i, rc, j) for i, lc in enumerate(source_cols(left)) for j, rc in enumerate(source_cols(right))],
        "left_column string, left_pos int, right_column string, right_pos int",
    )
    return pairs.join(shared, ["left_column", "right_column"], "left").select(
        "left_column", "right_column", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"), "left_pos", "right_pos"
    )


def best_join_pair(matrix: DataFrame) -> DataFrame:
    """The pair with the largest overlap (earlier left, then right, column on
    ties); no row when nothing overlaps."""
    return (
        matrix.where(F.col("shared") > 0)
        .orderBy(F.desc("shared"), "left_pos", "right_pos")
        .limit(1)
        .select("left_column", "right_column", "shared")
    )


def _marked_columns(df: DataFrame, table: str, limit: int, marker: str) -> DataFrame:
    """Flagged columns of one table, from two global aggregates and no sort.

    A column is flagged when its earliest non-blank value holding the marker
    is among its first ``limit`` non-blank values, that is, when fewer than
    ``limit`` non-blank values come before it. The first aggregate finds, per
    column, the ``src_line`` of the earliest marked value; the second counts
    the non-blank values before it, in those columns and lines only. Each task
    sends one row whatever the table's size, and no column is ever sorted. Rows that repeat a ``src_line`` are copies, so they are marked
    alike and count once each, as in file order.
    """
    text = lambda c: F.col(c).cast("string")
    line = lambda c: F.min(F.when(F.lower(text(c)).contains(marker), F.col("src_line"))).alias(c)
    # one row, as wide as the table
    first_marked = {c: n for c, n in df.agg(*map(line, source_cols(df))).first().asDict().items() if n is not None}
    if not first_marked:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string")
    earlier = df.where(F.col("src_line") < max(first_marked.values()))
    before = earlier.agg(*[F.count_if(T.blank_to_null(text(c)).isNotNull() & (F.col("src_line") < n)).alias(c) for c, n in first_marked.items()])
    return before.unpivot([], list(first_marked), "column_name", "before").where(F.col("before") < limit).select(F.lit(table).alias("table_name"), "column_name")


def detect_id_url_columns(tables: Mapping[str, DataFrame], limit: int = URL_SCAN_LIMIT,
                          marker: str = LICENSE_LINK_MARKER) -> DataFrame:
    """Columns whose first ``limit`` non-blank values (by ``src_line``) hold a
    license link marker in any letter case."""
    return _union([_marked_columns(df, name, limit, marker) for name, df in tables.items()])


def harvest_license_ids(table: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Distinct license ids named by ``licid=`` links (any case) in the given
    columns: the whole ASCII digit run after the first marker of each cell,
    leading zeros kept, with the number of cells naming it."""
    if not link_columns:
        return table.sparkSession.createDataFrame([], "license_id string, cells bigint")
    long = long_values(table, "t", link_columns)
    ids = long.select(F.regexp_extract("value", r"(?i)licid=([0-9]+)", 1).alias("license_id")).where(
        F.col("license_id") != ""
    )
    return ids.groupBy("license_id").agg(F.count("*").alias("cells"))


def flagged_columns(detected: DataFrame, table: str) -> list[str]:
    """Names of the flagged columns of one table. The list is bounded by the
    table's width, so bringing it to the driver moves no data."""
    return [r["column_name"] for r in detected.where(F.col("table_name") == table).select("column_name").collect()]


def id_variants(ids: DataFrame) -> DataFrame:
    """Each id, and the same id without its leading zeros (when any remain)."""
    stripped = F.regexp_replace("license_id", "^0+", "")
    return (
        ids.select(F.col("license_id").alias("variant"), "license_id")
        .unionByName(ids.select(stripped.alias("variant"), "license_id").where(F.col("variant") != ""))
        .distinct()
    )


def rows_mentioning_ids(table: DataFrame, ids: DataFrame, id_lengths: Sequence[int]) -> DataFrame:
    """Rows in which any source column contains any id (or the id without
    leading zeros) as a substring, with the number of distinct ids found.

    The scan looks at every digit string of an id's length and drops, by a small
    filter made from the ids, nearly all that are none. An equi-join settles the
    rest, so what is shuffled grows with the hits, not with the text.
    ``id_lengths`` are the distinct lengths of the id variants (a handful of
    small numbers).
    """
    if not id_lengths:
        return table.sparkSession.createDataFrame([], "src_line bigint, matched_ids bigint")
    variants = id_variants(ids)
    found = numbers_within(table, source_cols(table), id_lengths, number_filter(variants.select("variant")))
    return found.distinct().join(variants, "variant").groupBy("src_line").agg(F.count_distinct("license_id").alias("matched_ids"))


def variant_lengths(ids: DataFrame) -> list[int]:
    """Distinct lengths of the ids and their zero-stripped forms; a few small
    integers however many ids there are."""
    return [r[0] for r in id_variants(ids).select(F.length("variant")).distinct().collect()]
