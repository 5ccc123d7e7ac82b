"""Raw extract files: detect each file's text encoding and profile its CSV.

Source files come as one row per file (name, dataset, bytes). Telling
cp950 from Big5 from UTF-8, and parsing CSV whose quoted fields span lines,
needs exact codec and CSV semantics that Spark's expressions lack, so each
file is handled by a small vectorized Python helper (an Arrow-batched
Pandas UDF). Spark spreads the files over tasks; a task only ever holds the
files of its batch, and each file is parsed once, into a compact summary.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shortfall.sources.raw import CLAIMS, HEADERS, ITEMS, LICENSES, RECALLS

# Encodings tried in order; the first that decodes the whole file wins.
ENCODINGS = ("utf-8-sig", "utf-8", "cp950", "big5")

SUMMARY = StructType(
    [
        StructField("encoding", StringType()),
        StructField("status", StringType()),
        StructField("record_count", LongType()),
        StructField("header", ArrayType(StringType())),
        StructField("empty_fields", ArrayType(LongType())),
    ]
)


# Dataset names the extract files carry, and the source table each one feeds.
DATASET_TABLES = {"licenses": LICENSES, "items": ITEMS, "claims": CLAIMS, "recalls": RECALLS}

RECORD_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("dataset", StringType()),
        StructField("encoding", StringType()),
        StructField("record_no", LongType()),
        StructField("header", ArrayType(StringType())),
        StructField("fields", ArrayType(StringType())),
    ]
)


def decode(content: bytes | None) -> tuple[str | None, str | None]:
    """The file's text and the first encoding that decodes all of it, or
    ``(None, None)`` when none does. A leading BOM is not part of the text."""
    if content is None:
        return None, None
    for enc in ENCODINGS:
        try:
            text = bytes(content).decode(enc)
        except UnicodeDecodeError:
            continue
        return (text[1:] if text.startswith("\ufeff") else text), enc
    return None, None


def csv_rows(text: str):
    """CSV records of a decoded file: double-quote quoting, quoted fields may
    span lines, blank lines skipped. Fields may be as long as the file."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    for row in csv.reader(io.StringIO(text, newline=""), quotechar='"', doublequote=True):
        if row:
            yield row


def summarize_file(content: bytes | None) -> dict:
    """Encoding, record count, header and per-column empty-field counts of
    one CSV file's bytes. Undecodable files report status ``error``."""
    text, encoding = decode(content)
    if text is None:
        return {"encoding": None, "status": "error", "record_count": None, "header": None, "empty_fields": None}
    header = None
    empties: list[int] = []
    records = 0
    for row in csv_rows(text):
        if header is None:
            header = row
            empties = [0] * len(header)
            continue
        records += 1
        for i in range(len(header)):
            if i >= len(row) or row[i] == "":
                empties[i] += 1
    return {
        "encoding": encoding,
        "status": "decoded",
        "record_count": records,
        "header": header or [],
        "empty_fields": empties,
    }


def unique_names(header: list[str]) -> list[str]:
    """Header names made unique as pandas does: a repeat of ``X`` becomes
    ``X.1``, ``X.2``, and so on."""
    seen: dict[str, int] = {}
    out = []
    for h in header:
        name = h
        while name in seen:
            seen[h] += 1
            name = f"{h}.{seen[h]}"
        seen.setdefault(name, 0)
        out.append(name)
    return out


def file_records(batches):
    """``mapInPandas`` body: every record of every decodable file in the
    batch, with the file's header. Short records are padded with empty
    fields; fields beyond the header's width are kept under the names
    ``extra_1``, ``extra_2`` and so on. One output frame per file, so a task holds one file's records at a time."""
    for batch in batches:
        for name, dataset, content in zip(batch["file_name"], batch["dataset"], batch["content"]):
            text, encoding = decode(content)
            if text is None:
                continue
            rows = csv_rows(text)
            header = next(rows, None)
            if header is None:
                continue
            header = unique_names(header)
            records = [r + [""] * (len(header) - len(r)) for r in rows]
            names = [header + [f"extra_{i}" for i in range(1, len(r) - len(header) + 1)] for r in records]
            yield pd.DataFrame({
                "file_name": name,
                "dataset": dataset,
                "encoding": encoding,
                "record_no": range(1, len(records) + 1),
                "header": names,
                "fields": records,
            })


# The decoder needs only the standard library and pandas, so it is shipped to
# the Python workers by value: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(SUMMARY)
def _summaries(contents: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([summarize_file(c) for c in contents])


def extract_records(extracts: DataFrame) -> DataFrame:
    """Every record of every decodable extract file, one row per record:
    ``record_no`` counts from 1 after the header, and ``record`` maps each
    column's English name (its source header where the dataset's headers do
    not name it) to the field text, an empty field being null.

    Files are independent, so Spark spreads them over tasks; each file is
    decoded and parsed once, in the task that holds it. Undecodable files
    give no records (``extract_decoding`` reports them).
    """
    raw = extracts.select("file_name", "dataset", "content").mapInPandas(file_records, RECORD_SCHEMA)
    names = F.col("header")
    for dataset, table in DATASET_TABLES.items():
        to_en = F.create_map(*[x for en, zh in HEADERS[table] for x in (F.lit(zh), F.lit(en))])
        renamed = F.transform("header", _renamer(to_en))
        names = F.when(F.col("dataset") == dataset, renamed).otherwise(names)
    values = F.transform("fields", lambda v: F.nullif(v, F.lit("")))
    return raw.select(
        "file_name", "dataset", "encoding", "record_no",
        F.map_from_arrays(names, values).alias("record"),
    )


def _renamer(to_en):
    # A one-argument lambda: transform() passes the element index to a second one.
    return lambda h: F.coalesce(to_en[h], h)


def landed_table(records: DataFrame, dataset: str) -> DataFrame:
    """The records of one dataset in its source table's shape: every source
    column in source order (null where a file lacks it), then ``file_name``
    and ``record_no``."""
    table = DATASET_TABLES[dataset]
    rows = records.where(F.col("dataset") == dataset)
    return rows.select(*[F.col("record")[en].alias(en) for en, _ in HEADERS[table]], "file_name", "record_no")


def extract_summaries(extracts: DataFrame) -> DataFrame:
    """One row per file with its decode summary."""
    return extracts.select("file_name", "dataset", _summaries("content").alias("s")).select("file_name", "dataset", "s.*")


def extract_decoding(extracts: DataFrame) -> DataFrame:
    """Each file's encoding, status and record count."""
    return extract_summaries(extracts).select("file_name", "dataset", "encoding", "status", "record_count")


def quarantined_extracts(summaries: DataFrame) -> DataFrame:
    """Files no supported encoding decodes, by name."""
    return summaries.where(F.col("status") == "error").select("file_name", "dataset")


def source_profile(extracts: DataFrame) -> DataFrame:
    """One row per file and header column: encoding, rows, columns and the
    share of empty fields; an undecodable file gives one ``error`` row."""
    s = extract_summaries(extracts)
    ok = s.where(F.col("status") == "decoded").select(
        "file_name",
        F.lit("profiled").alias("status"),
        "encoding",
        F.col("record_count").alias("row_count"),
        F.size("header").cast("bigint").alias("column_count"),
        F.explode(F.arrays_zip(F.col("header").alias("h"), F.col("empty_fields").alias("e"))).alias("z"),
    ).select(
        "file_name",
        "status",
        "encoding",
        "row_count",
        "column_count",
        F.col("z.h").alias("column_name"),
        F.when(F.col("row_count") > 0, F.col("z.e") / F.col("row_count")).otherwise(0.0).alias("missing_ratio"),
    )
    bad = s.where(F.col("status") == "error").select(
        "file_name",
        "status",
        F.lit(None).cast("string").alias("encoding"),
        F.lit(None).cast("bigint").alias("row_count"),
        F.lit(None).cast("bigint").alias("column_count"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("missing_ratio"),
    )
    return ok.unionByName(bad)
