"""Recall events, their matches to shortage groups, and recall features.

A recall line matches by license key; only a line with no key at all falls
back to the product name. The master side of each match is first reduced
to distinct ``(key, group)`` and ``(name, group)`` pairs, so a key or a name
shared by thousands of products adds each group once, not once per product.
Identical recall lines are separate recalls: identity is ``src_line``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.functions.dates import as_date, notice_date
from shortfall.sources.raw import require_columns

RECALL_COLUMNS = (
    "shortage_group_key",
    "recall_count_12m",
    "recall_count_24m",
    "severe_recall_flag",
    "latest_recall_date",
    "match_confidence",
)

REQUIRED = ("recall_level", "notice_date", "product", "license_numbers")


def _checked(recalls: DataFrame) -> DataFrame:
    return require_columns(recalls, REQUIRED + ("src_line",), "recalls")


def recall_events_clean(recalls: DataFrame) -> DataFrame:
    """Typed recall events: parsed date, severity flag and a validity flag for
    the date. Rows whose date does not parse keep ``date_valid`` false."""
    d = notice_date("notice_date")
    return _checked(recalls).select(
        "src_line",
        d.alias("recall_date"),
        T.severity_flag("recall_level").alias("is_severe"),
        d.isNotNull().alias("date_valid"),
    )


def quarantined_recalls(recalls: DataFrame) -> DataFrame:
    """Recall lines whose date does not parse, kept aside with their raw date."""
    return _checked(recalls).where(notice_date("notice_date").isNull()).select("src_line", "notice_no", "notice_date")


def recall_license_keys(recalls: DataFrame) -> DataFrame:
    """One row per key in each recall line's license list, position from 1."""
    return _checked(recalls).select(
        "src_line", F.posexplode(T.license_key_list("license_numbers")).alias("pos", "license_key")
    ).select("src_line", (F.col("pos") + 1).cast("int").alias("position"), "license_key")


def recall_match_names(recalls: DataFrame) -> DataFrame:
    """The name each recall line matches products by, and whether it has a key."""
    return _checked(recalls).select(
        "src_line",
        T.match_name("product").alias("match_name"),
        (F.size(T.license_key_list("license_numbers")) > 0).alias("has_license_key"),
    )


def master_match_index(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(license_key, group)`` and ``(match_name, group)`` pairs."""
    by_key = (
        master.select(T.license_key("license_no").alias("license_key"), "shortage_group_key")
        .where(F.col("license_key").isNotNull())
        .distinct()
    )
    by_name = (
        master.select(T.match_name("product_name").alias("match_name"), "shortage_group_key")
        .where(F.col("match_name").isNotNull())
        .distinct()
    )
    return by_key, by_name


def recall_matches(recalls: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct ``(src_line, group, confidence)``: ``high`` by license key,
    ``low`` by name for lines with no key. Nulls never match."""
    prepared = _checked(recalls).select(
        "src_line",
        F.array_distinct(T.license_key_list("license_numbers")).alias("keys"),
        T.match_name("product").alias("match_name"),
    )
    by_key, by_name = master_match_index(master)
    high = (
        prepared.select("src_line", F.explode("keys").alias("license_key"))
        .join(by_key, "license_key")
        .select("src_line", "shortage_group_key", F.lit("high").alias("match_confidence"))
    )
    low = (
        prepared.where((F.size("keys") == 0) & F.col("match_name").isNotNull())
        .join(by_name, "match_name")
        .select("src_line", "shortage_group_key", F.lit("low").alias("match_confidence"))
    )
    return high.unionByName(low).distinct()


def matched_events(recalls: DataFrame, master: DataFrame) -> DataFrame:
    """Matches with the event's date and severity attached."""
    events = recall_events_clean(recalls).dropDuplicates(["src_line"])
    return recall_matches(recalls, master).join(events, "src_line")


def recalls_by_match(recalls: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Recall lines summed by what they match groups with: their set of license
    keys or, for lines with no key, their name.

    ``c12`` and ``c24`` count the lines dated within the trailing 12 and 24
    months. Sums of disjoint recall lines add up.
    """
    a = as_date(as_of)
    keys = F.array_sort(F.array_distinct(T.license_key_list("license_numbers")))
    lines = _checked(recalls).where(F.col("src_line").isNotNull()).dropDuplicates(["src_line"]).select(
        keys.alias("keys"),
        T.match_name("product").alias("match_name"),
        notice_date("notice_date").alias("d"),
        T.severity_flag("recall_level").alias("is_severe"),
    )
    lines = lines.withColumn("match_name", F.when(F.size("keys") == 0, F.col("match_name")))
    return lines.where((F.size("keys") > 0) | F.col("match_name").isNotNull()).groupBy("keys", "match_name").agg(
        F.count_if(F.col("d").between(F.add_months(a, -12), a)).alias("c12"),
        F.count_if(F.col("d").between(F.add_months(a, -24), a)).alias("c24"),
        F.bool_or("is_severe").alias("severe"),
        F.max("d").alias("latest"),
    )


def matched_sums(sums: DataFrame, master: DataFrame) -> DataFrame:
    """Rows of :func:`recalls_by_match` with each group that they match, once, and the confidence."""
    by_key, by_name = master_match_index(master)
    high = sums.withColumn("license_key", F.explode("keys")).join(by_key, "license_key").dropDuplicates(["keys", "shortage_group_key"])
    low = sums.where("match_name is not null").join(by_name, "match_name")
    columns = ["shortage_group_key", "c12", "c24", "severe", "latest"]
    return high.select(*columns, F.lit("high").alias("match_confidence")).union(low.select(*columns, F.lit("low")))


def _window_counts(as_of: str | _dt.date) -> list:
    a = as_date(as_of)
    d = F.col("recall_date")
    return [
        F.count_distinct(F.when(d.between(F.add_months(a, -12), a), F.col("src_line"))).alias("recall_count_12m"),
        F.count_distinct(F.when(d.between(F.add_months(a, -24), a), F.col("src_line"))).alias("recall_count_24m"),
    ]


def _history() -> list:
    return [
        F.coalesce(F.bool_or("is_severe"), F.lit(False)).alias("severe_recall_flag"),
        F.max("recall_date").alias("latest_recall_date"),
        F.when(F.bool_or(F.col("match_confidence") == "high"), "high").otherwise("low").alias("match_confidence"),
    ]


def trailing_recall_counts(matched: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Distinct matched recalls dated within the trailing 12 and 24 calendar
    months, both ends inclusive, per group with any match."""
    return matched.groupBy("shortage_group_key").agg(*_window_counts(as_of))


def recall_history(matched: DataFrame) -> DataFrame:
    """Per group over all matches: any severe, the latest date, confidence."""
    return matched.groupBy("shortage_group_key").agg(*_history())


def recall_features(recalls: DataFrame, master: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Recall features for every master group; groups without matches get
    0, 0, false, null and ``none``."""
    per_group = matched_events(recalls, master).groupBy("shortage_group_key").agg(*_window_counts(as_of), *_history())
    groups = master.select("shortage_group_key").distinct()
    return groups.join(per_group, "shortage_group_key", "left").select(
        "shortage_group_key",
        F.coalesce("recall_count_12m", F.lit(0)).cast("bigint").alias("recall_count_12m"),
        F.coalesce("recall_count_24m", F.lit(0)).cast("bigint").alias("recall_count_24m"),
        F.coalesce("severe_recall_flag", F.lit(False)).alias("severe_recall_flag"),
        "latest_recall_date",
        F.coalesce("match_confidence", F.lit("none")).alias("match_confidence"),
    )


def recall_match_coverage(recalls: DataFrame, master: DataFrame) -> DataFrame:
    """Matched recall lines, all recall lines, and the latest matched date
    (the as-of date a run would default to)."""
    matched = matched_events(recalls, master)
    total = _checked(recalls).select(F.count("*")).scalar()
    return matched.agg(
        F.count_distinct("src_line").alias("matched_recalls"),
        F.max("recall_date").alias("latest_matched_date"),
    ).select("matched_recalls", total.alias("total_recalls"), "latest_matched_date")


def recall_monthly_trend(recalls: DataFrame, master: DataFrame) -> DataFrame:
    """Matched recall lines per calendar month, severe ones apart."""
    m = matched_events(recalls, master).where(F.col("recall_date").isNotNull())
    return m.groupBy(F.trunc("recall_date", "month").alias("month")).agg(
        F.count_distinct("src_line").alias("recalls"),
        F.count_distinct(F.when(F.col("is_severe"), F.col("src_line"))).alias("severe"),
        F.count_distinct("shortage_group_key").alias("groups"),
    )
