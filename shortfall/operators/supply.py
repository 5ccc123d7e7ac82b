"""Supply features per shortage group: licenses, manufacturers, imports.

All of it is grouped aggregation on ``shortage_group_key`` (with a first
level on ``(group, manufacturer)`` for the import share), so Spark combines
partial aggregates map-side before the shuffle and a group holding a large
share of the products never reaches one task unreduced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.functions.dates import as_date, slash_date

SUPPLY_COLUMNS = (
    "shortage_group_key",
    "active_license_count",
    "manufacturer_count",
    "import_manufacturer_ratio",
    "single_supplier_flag",
    "expiring_license_count",
)

EXPIRING_WITHIN_DAYS = 180


def license_activity(lmaster: DataFrame, as_of: str | _dt.date, window_days: int = EXPIRING_WITHIN_DAYS,
                     expiry_column: str = "license_expiry_date") -> DataFrame:
    """Flag each master product's license as active and as expiring soon.

    ``lmaster`` is the linked master (it carries the linked license's raw
    expiry date). Active: a license, and no expiry or expiry on or after the
    as-of date. Expiring: a license expiring within ``[as_of, as_of + window]``.
    A master without ``expiry_column`` has no expiry dates.
    """
    expiry = slash_date(expiry_column) if expiry_column in lmaster.columns else F.lit(None).cast("date")
    as_of_c = as_date(as_of)
    has_license = F.col("license_no").isNotNull()
    return lmaster.select(
        "drug_code",
        "shortage_group_key",
        "license_no",
        (F.col("license_src_line") if "license_src_line" in lmaster.columns
         else F.lit(None).cast("bigint")).alias("license_src_line"),
        expiry.alias("expiry_date"),
        (has_license & (expiry.isNull() | (expiry >= as_of_c))).alias("is_active"),
        (has_license & F.coalesce(expiry.between(as_of_c, F.date_add(as_of_c, window_days)), F.lit(False))).alias("is_expiring"),
    )


def group_license_counts(activity: DataFrame) -> DataFrame:
    """Distinct active and distinct expiring licenses per group."""
    lic = T.supplier_label("license_no")
    return activity.groupBy("shortage_group_key").agg(
        F.count_distinct(F.when(F.col("is_active"), lic)).alias("active_license_count"),
        F.count_distinct(F.when(F.col("is_expiring"), lic)).alias("expiring_license_count"),
    )


def supplier_concentration(master: DataFrame) -> DataFrame:
    """Distinct manufacturers per group and whether exactly one supplies it.
    Holders of expired licenses still count."""
    return (
        master.groupBy("shortage_group_key")
        .agg(F.count_distinct(T.supplier_label("manufacturer")).alias("manufacturer_count"))
        .withColumn("single_supplier_flag", F.col("manufacturer_count") == 1)
    )


def import_dependence(master: DataFrame) -> DataFrame:
    """Share of a group's manufacturers that are imported.

    A manufacturer's country within a group is the one on its row with the
    smallest drug code, even when that is null.
    """
    per_maker = (
        master.select(
            "shortage_group_key",
            "drug_code",
            T.supplier_label("manufacturer").alias("maker"),
            T.supplier_label("country").alias("country"),
        )
        .groupBy("shortage_group_key", "maker")
        .agg(F.min_by("country", "drug_code").alias("country"))
    )
    return (
        per_maker.groupBy("shortage_group_key")
        .agg(
            F.count_if(F.col("maker").isNotNull() & T.is_imported("country")).alias("imported_manufacturers"),
            F.count("maker").alias("manufacturer_count"),
        )
        .withColumn(
            "import_manufacturer_ratio",
            F.coalesce(F.try_divide(F.col("imported_manufacturers").cast("double"), F.col("manufacturer_count")), F.lit(0.0)),
        )
    )


def supply_features(lmaster: DataFrame, as_of: str | _dt.date, window_days: int = EXPIRING_WITHIN_DAYS) -> DataFrame:
    """All supply features per group, one row for every master group."""
    counts = group_license_counts(license_activity(lmaster, as_of, window_days))
    makers = import_dependence(lmaster)
    return counts.join(makers, "shortage_group_key").select(
        "shortage_group_key",
        "active_license_count",
        "manufacturer_count",
        "import_manufacturer_ratio",
        (F.col("manufacturer_count") == 1).alias("single_supplier_flag"),
        "expiring_license_count",
    )


def cancellation_exposure(activity: DataFrame, licenses: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Per shortage group, how much of its counted supply rests on cancelled
    licenses.

    The supply features count a license as active from its expiry date
    alone, so a cancelled license still counts. Here each master product's
    linked license record (``license_src_line`` of ``activity``) is looked up
    for a cancellation: a non-blank status, or a cancellation date on or
    before the as-of date. Per group: distinct linked licenses, distinct
    cancelled ones, the cancelled share (0 without licenses) and how many of
    the licenses counted as active are cancelled.
    """
    as_of_c = as_date(as_of)
    cancel = licenses.select(
        F.col("src_line").alias("license_src_line"),
        (
            T.blank_to_null("cancel_status").isNotNull()
            | F.coalesce(slash_date("cancel_date") <= as_of_c, F.lit(False))
        ).alias("is_cancelled"),
    )
    lic = T.supplier_label("license_no")
    linked = activity.join(cancel, "license_src_line", "left")
    cancelled = F.coalesce(F.col("is_cancelled"), F.lit(False))
    out = linked.groupBy("shortage_group_key").agg(
        F.count_distinct(lic).alias("linked_licenses"),
        F.count_distinct(F.when(cancelled, lic)).alias("cancelled_licenses"),
        F.count_distinct(F.when(cancelled & F.col("is_active"), lic)).alias("active_but_cancelled"),
    )
    return out.select(
        "shortage_group_key",
        "linked_licenses",
        "cancelled_licenses",
        F.coalesce(
            F.try_divide(F.col("cancelled_licenses").cast("double"), F.col("linked_licenses")), F.lit(0.0)
        ).alias("cancelled_share"),
        "active_but_cancelled",
    )
