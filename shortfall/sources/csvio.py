"""CSV files under the sources' own (Chinese) headers.

Spark's CSV writer trims leading and trailing spaces and escapes quotes with
a backslash by default; both would change field values on a round trip, so
the writer here turns trimming off and doubles quotes, and the reader reads
quoted fields that span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.sources.raw import HEADERS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_source_csv(df: DataFrame, path: str, table: str) -> None:
    """Overwrite ``path`` with a CSV folder: every source column of ``table``
    in source order under its source header, then ``src_line``."""
    cols = [F.col(en).cast("string").alias(zh) for en, zh in HEADERS[table]]
    out = df.select(*cols, F.col("src_line").cast("string").alias("src_line"))
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_source_csv_back(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a folder written by :func:`write_source_csv`, all fields as text,
    with English column names and ``src_line`` as a number."""
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "false").csv(path)
    to_en = {zh: en for en, zh in HEADERS[table]}
    return df.select(
        *[F.col(f"`{c}`").alias(to_en.get(c, c)) for c in df.columns if c != "src_line"],
        F.col("src_line").cast("bigint").alias("src_line"),
    )
