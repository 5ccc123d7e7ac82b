"""Landing raw extract files as source tables.

Each dataset's files together form one table in the shape of its source, with
``src_line`` counting all records by file name, then by position in the file. No
record is sorted for that: files are numbered from their record counts, with one
running sum within each range of file names and one over the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.session import stage_table
from shortfall.sources import extracts as EX
from shortfall.sources.raw import HEADERS


def file_offsets(summaries: DataFrame) -> DataFrame:
    """``file_name, first_line``: the number of records in all files before each one.

    ``summaries`` has ``file_name`` (unique) and ``record_count``.
    """
    ranged = summaries.select("file_name", "record_count").repartitionByRange("file_name")
    # written, so that every later step sees the same ranges
    files = stage_table(ranged.withColumn("range_no", F.spark_partition_id()), "file-ranges")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # one row per range, as many as there are partitions
    ranges = files.groupBy("range_no").agg(F.sum("record_count").alias("n")).select(
        "range_no", F.coalesce(F.sum("n").over(before(Window.orderBy("range_no"))), F.lit(0)).alias("range_first")
    )
    within = F.coalesce(F.sum("record_count").over(before(Window.partitionBy("range_no").orderBy("file_name"))), F.lit(0))
    return files.withColumn("within", within).join(F.broadcast(ranges), "range_no").select(
        "file_name", (F.col("range_first") + F.col("within")).alias("first_line")
    )


def land(extracts: DataFrame, summaries: DataFrame, dataset: str) -> DataFrame | None:
    """One dataset's files as its source table, written once; None if none of them can be decoded.

    ``summaries`` are those of :func:`shortfall.sources.extracts.extract_summaries`,
    as a written table. A column that none of the files has is left out, so that
    jobs which need it can refuse the table.
    """
    files = summaries.where((F.col("dataset") == dataset) & (F.col("status") == "decoded"))
    named = lambda en, zh: F.bool_or(F.arrays_overlap("header", F.array(F.lit(en), F.lit(zh)))).alias(en)
    source_columns = HEADERS[EX.DATASET_TABLES[dataset]]
    found = files.agg(F.count("*").alias("n_files"), *(named(en, zh) for en, zh in source_columns)).first()
    if not found["n_files"]:
        return None
    columns = [en for en, _ in source_columns if found[en]]
    records = EX.landed_table(EX.extract_records(extracts.where(F.col("dataset") == dataset)), dataset)
    numbered = records.join(file_offsets(files), "file_name").select(*columns, (F.col("first_line") + F.col("record_no") - 1).alias("src_line"))
    return stage_table(numbered, f"landed-{dataset}")


def row_digest(columns: list[Column]) -> Column:
    """A digest of a row's texts in order. Empty texts count as null, and nulls equal each other."""
    return F.unhex(F.sha2(F.to_json(F.array(*[F.nullif(c, F.lit("")) for c in columns])), 256))


def unmatched_records(extracts: DataFrame, summaries: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per file, its records and those that no row of its dataset's table equals.

    ``tables`` maps datasets to source tables. Columns are compared as text, all of
    them at once by a SHA-256 of the row, so wide rows are not shuffled. A record
    with more fields than its header matches nothing, nor does one of a dataset
    without a table.
    """
    known = None
    digest = F.lit(None).cast("binary")
    for dataset, table in tables.items():
        names = [en for en, _ in HEADERS[EX.DATASET_TABLES[dataset]]]
        rows = table.select(F.lit(dataset).alias("dataset"), row_digest([F.col(c) for c in names]).alias("digest")).distinct()
        known = rows if known is None else known.union(rows)
        digest = F.when(F.col("dataset") == dataset, row_digest([F.col("record")[c] for c in names])).otherwise(digest)
    wide = F.map_contains_key("record", F.lit("extra_1"))
    records = EX.extract_records(extracts).select("file_name", "dataset", F.when(~wide, digest).alias("digest"))
    # repeated records of a file are counted before they are shuffled
    counted = records.groupBy("file_name", "dataset", "digest").count()
    judged = counted.join(known.withColumn("matched", F.lit(True)), ["dataset", "digest"], "left").groupBy("file_name").agg(
        F.sum("count").alias("records"), F.sum(F.when(F.col("matched"), 0).otherwise(F.col("count"))).alias("unmatched_records")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return summaries.where("status = 'decoded'").select("file_name", "dataset").join(judged, "file_name", "left").select(
        "file_name", "dataset", zero("records"), zero("unmatched_records")
    )


def drift(files: DataFrame, extracts: DataFrame) -> DataFrame:
    """:func:`unmatched_records` summed up per dataset, with the number of files that have any."""
    found = files.groupBy("dataset").agg(
        F.count("*").alias("files"), F.sum("records").alias("records"), F.sum("unmatched_records").alias("unmatched_records"),
        F.count_if(F.col("unmatched_records") > 0).alias("drifted_files"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return extracts.select("dataset").distinct().join(found, "dataset", "left").select(
        "dataset", *map(zero, ("files", "records", "unmatched_records", "drifted_files"))
    )
