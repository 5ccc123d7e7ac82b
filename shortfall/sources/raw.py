"""Scans of the four raw medicine sources.

Raw tables arrive either as Parquet with English column names, or as the
public CSV files with Chinese headers. Both land as the same all-string
DataFrame, plus ``src_line``: the record's position in its source, used
wherever "first in the file" matters.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.session import stage_table
from shortfall.sources.tables import path_exists

ITEMS = "benefit_items"
LICENSES = "drug_licenses"
CLAIMS = "benefit_claims"
RECALLS = "drug_recalls"
EXTRACTS = "source_extracts"
SIGNALS = "external_signals"
SOURCE_TABLES = (ITEMS, LICENSES, CLAIMS, RECALLS)

# English column name and the source's own Chinese header, in source order.
HEADERS: dict[str, tuple[tuple[str, str], ...]] = {
    LICENSES: (
        ("license_number", "許可證字號"),
        ("cancel_status", "註銷狀態"),
        ("cancel_date", "註銷日期"),
        ("cancel_reason", "註銷理由"),
        ("expiry_date", "有效日期"),
        ("issue_date", "發證日期"),
        ("license_kind", "許可證種類"),
        ("former_license_number", "舊證字號"),
        ("customs_document_no", "通關簽審文件編號"),
        ("chinese_name", "中文品名"),
        ("english_name", "英文品名"),
        ("indication", "適應症"),
        ("dosage_form", "劑型"),
        ("packaging", "包裝"),
        ("drug_category", "藥品類別"),
        ("controlled_class", "管制藥品分類級別"),
        ("main_ingredients", "主成分略述"),
        ("applicant_name", "申請商名稱"),
        ("applicant_address", "申請商地址"),
        ("applicant_tax_id", "申請商統一編號"),
        ("manufacturer_name", "製造商名稱"),
        ("plant_address", "製造廠廠址"),
        ("plant_company_address", "製造廠公司地址"),
        ("manufacturer_country", "製造廠國別"),
        ("manufacturing_process", "製程"),
        ("change_date", "異動日期"),
        ("dosage_text", "用法用量"),
        ("package_barcode", "包裝與國際條碼"),
    ),
    ITEMS: (
        ("change_flag", "異動"),
        ("drug_code", "藥品代號"),
        ("english_name", "藥品英文名稱"),
        ("chinese_name", "藥品中文名稱"),
        ("composition", "成分"),
        ("pack_size", "規格量"),
        ("pack_unit", "規格單位"),
        ("single_or_compound", "單複方"),
        ("price", "支付價"),
        ("valid_from", "有效起日"),
        ("valid_to", "有效迄日"),
        ("vendor", "藥商"),
        ("plant_name", "製造廠名稱"),
        ("dosage_form", "劑型"),
        ("drug_class", "藥品分類"),
        ("class_group", "分類分組名稱"),
        ("atc_code", "ATC代碼"),
        ("coverage_section", "給付規定章節"),
        ("license_url", "藥品代碼超連結"),
        ("coverage_url", "給付規定章節連結"),
    ),
    CLAIMS: (
        ("claim_year", "費用年"),
        ("drug_code", "藥品代碼"),
        ("class_group", "藥品分類分組名稱"),
        ("first_month", "申報起始年月"),
        ("last_month", "申報結束年月"),
        ("qty_male", "醫令量_男性"),
        ("qty_female", "醫令量_女性"),
        ("qty_total", "醫令量_合計"),
        ("bundled_qty_male", "含包裹支付的醫令量_男性"),
        ("bundled_qty_female", "含包裹支付的醫令量_女性"),
        ("bundled_qty_total", "含包裹支付的醫令量_合計"),
    ),
    RECALLS: (
        ("recall_level", "回收分級"),
        ("notice_no", "文號"),
        ("notice_date", "日期"),
        ("product", "產品"),
        ("license_numbers", "許可證字號"),
        ("lot_numbers", "批號"),
        ("license_holder", "許可證持有者"),
        ("reason", "原因"),
    ),
}

# Columns each transform cannot do without.
REQUIRED: dict[str, tuple[str, ...]] = {
    ITEMS: ("drug_code", "src_line"),
    LICENSES: ("license_number", "src_line"),
    CLAIMS: ("claim_year", "drug_code", "src_line"),
    RECALLS: ("recall_level", "notice_date", "product", "license_numbers", "src_line"),
    SIGNALS: ("drug_code", "global_shortage_score", "price_or_exit_score"),
}


def source_columns(table: str) -> list[str]:
    """The source's own columns in source order (``src_line`` excluded)."""
    return [name for name, _ in HEADERS[table]]


def chinese_headers(table: str) -> dict[str, str]:
    return dict(HEADERS[table])


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> DataFrame:
    """Raise ``ValueError`` at plan time when required columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table: ``<source_dir>/<table>.parquet``, or where there is
    none, ``<source_dir>/<table>.csv`` (a file or a folder of files) under the
    source's own headers. CSV is written as Parquet first, which also settles
    each record's ``src_line``."""
    path = os.path.join(source_dir, table)
    if not path_exists(spark, f"{path}.parquet") and path_exists(spark, f"{path}.csv"):
        df = stage_table(read_source_csv(spark, f"{path}.csv", table), table)
    else:
        df = spark.read.parquet(f"{path}.parquet")
    if table in REQUIRED:
        require_columns(df, REQUIRED[table], table)
    return df


def read_source_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read raw CSV files with the source's Chinese headers.

    Every field stays a string and only an empty field is null. Quoted fields
    may hold commas, doubled quotes and newlines, so the reader runs in
    multi-line mode, which cannot split a file: scale comes from many files,
    and the result should be landed as Parquet once. ``src_line`` is stamped
    at the scan, before any shuffle: each file is one partition in
    multi-line mode, so the id grows with the row's position in its file and
    never repeats across files.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    to_english = {zh: en for en, zh in HEADERS[table]}
    return df.select(
        *[F.col(f"`{c}`").alias(to_english.get(c.lstrip("﻿"), c)) for c in df.columns],
        F.monotonically_increasing_id().alias("src_line"),
    )
