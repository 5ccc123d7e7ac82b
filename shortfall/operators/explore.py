"""Reading the scores: filters, facets, top-k, breakdowns and roll-ups.

These are the queries behind a score browser. Top-k uses ``orderBy().limit()``
which Spark plans as ``TakeOrderedAndProject``: each partition keeps its own
best ``k`` and only those meet, so no full sort or single-task window runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions import text as T

ALL = "All"
FACETS = ("ingredient_normalized", "atc_code", "manufacturer")
TOP_K = 50


def group_attributes(master: DataFrame) -> DataFrame:
    """Ingredient, ATC code and manufacturer of each group's master row with
    the smallest drug code."""
    attrs = F.struct("ingredient_normalized", "atc_code", "manufacturer")
    return (
        master.groupBy("shortage_group_key")
        .agg(F.min_by(attrs, "drug_code").alias("a"))
        .select("shortage_group_key", "a.*")
    )


def scores_with_attributes(scores: DataFrame, master: DataFrame) -> DataFrame:
    return scores.join(group_attributes(master), "shortage_group_key", "left")


def filter_scores(
    scored: DataFrame,
    risk_levels: Sequence[str] = ("High", "Medium"),
    ingredient: str = ALL,
    atc_code: str = ALL,
    manufacturer: str = ALL,
) -> DataFrame:
    """Rows whose level is listed and whose attributes equal each chosen value.

    An empty level list, ``All``, or a column the frame lacks switches that
    filter off. Comparisons are exact and case-sensitive.
    """
    cond = F.lit(True)
    levels = [lv for lv in risk_levels if lv != ALL]
    if levels and ALL not in risk_levels and "risk_level" in scored.columns:
        cond = cond & F.col("risk_level").isin(*levels)
    for col, value in (("ingredient_normalized", ingredient), ("atc_code", atc_code), ("manufacturer", manufacturer)):
        if value != ALL and col in scored.columns:
            cond = cond & (F.col(col).cast("string") == F.lit(value))
    return scored.where(cond)


def filter_facets(scored: DataFrame) -> DataFrame:
    """Choice lists: ``All`` at position 0 then sorted distinct values for each
    attribute facet; sorted distinct risk levels from position 1."""
    parts = []
    for facet in FACETS:
        if facet in scored.columns:
            parts.append(scored.select(F.lit(facet).alias("facet"), F.col(facet).cast("string").alias("option")))
    if "risk_level" in scored.columns:
        parts.append(scored.select(F.lit("risk_level").alias("facet"), F.col("risk_level").cast("string").alias("option")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.where(F.col("option").isNotNull()).distinct()
    # One facet's options are its distinct catalog values (ingredients, ATC
    # codes, manufacturers, levels), which the catalog bounds, not the data
    # volume; only those distinct values meet in a facet's task.
    w = Window.partitionBy("facet").orderBy("option")
    ranked = values.select("facet", F.row_number().over(w).cast("int").alias("position"), "option")
    spark = scored.sparkSession
    alls = spark.createDataFrame([(f, 0, ALL) for f in FACETS if f in scored.columns],
                                 "facet string, position int, option string")
    return alls.unionByName(ranked)


def top_risk_groups(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest totals, ties at the cut broken by the smaller key."""
    top = scores.orderBy(F.desc_nulls_last("total_risk_score"), F.asc("shortage_group_key")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("total_risk_score"), F.asc("shortage_group_key"))
    # The window sees at most k rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), *scores.columns)


def score_breakdown(top: DataFrame) -> DataFrame:
    """Component breakdown and explanation of the top groups (the price or
    exit component is not shown)."""
    return top.select(
        "shortage_group_key",
        "risk_level",
        "total_risk_score",
        "supply_score",
        "demand_score",
        "recall_score",
        "global_shortage_score",
        "risk_explanation",
    )


def explanation_lookup(top: DataFrame, rank_no: int = 1) -> DataFrame:
    """The explanation of the group at ``rank_no`` of the top groups (no row
    when there is none). The top rows carry the full score rows, so no
    second pass over the scores is needed."""
    return top.where(F.col("rank_no") == rank_no).select(
        "shortage_group_key", "risk_level", "total_risk_score", "risk_explanation"
    )


def score_kpis(scores: DataFrame) -> DataFrame:
    """Groups scored, maximum and mean total, and groups per level."""
    return scores.agg(
        F.count("*").alias("group_count"),
        F.max("total_risk_score").alias("max_total_score"),
        F.avg("total_risk_score").alias("mean_total_score"),
        F.count_if(F.col("risk_level") == "High").alias("high_count"),
        F.count_if(F.col("risk_level") == "Medium").alias("medium_count"),
        F.count_if(F.col("risk_level") == "Low").alias("low_count"),
    )


def score_freshness(written_scores: DataFrame, recall_features: DataFrame) -> DataFrame:
    """Rows scored, the latest recall date behind them and when the score
    table was written (from the files' modification time)."""
    latest = recall_features.select(F.max("latest_recall_date")).scalar()
    return written_scores.agg(
        F.count("*").alias("scored_rows"),
        F.max("_metadata.file_modification_time").alias("written_at"),
    ).select("scored_rows", latest.alias("latest_recall_date"), "written_at")


def ingredient_risk_rollup(scores: DataFrame, master: DataFrame) -> DataFrame:
    """Per normalized ingredient: groups, worst and mean total, High groups."""
    ing = master.select(
        "shortage_group_key", F.coalesce("ingredient_normalized", F.lit("UNKNOWN")).alias("ingredient")
    ).distinct()
    return (
        scores.join(ing, "shortage_group_key")
        .groupBy("ingredient")
        .agg(
            F.count_distinct("shortage_group_key").alias("groups"),
            F.max("total_risk_score").alias("max_total_score"),
            F.avg("total_risk_score").alias("mean_total_score"),
            F.count_distinct(F.when(F.col("risk_level") == "High", F.col("shortage_group_key"))).alias("high_groups"),
        )
    )


def manufacturer_exposure(master: DataFrame, concentration: DataFrame) -> DataFrame:
    """Per manufacturer: groups it supplies, groups it supplies alone, codes."""
    m = master.select(T.supplier_label("manufacturer").alias("manufacturer"), "shortage_group_key", "drug_code").where(
        F.col("manufacturer").isNotNull()
    )
    sole = concentration.select("shortage_group_key", (F.col("manufacturer_count") == 1).alias("sole"))
    return (
        m.join(sole, "shortage_group_key", "left")
        .groupBy("manufacturer")
        .agg(
            F.count_distinct("shortage_group_key").alias("groups"),
            F.count_distinct(F.when(F.col("sole"), F.col("shortage_group_key"))).alias("sole_supplier_groups"),
            F.count_distinct("drug_code").alias("codes"),
        )
    )
