"""Explainable 0-100 risk scores per shortage group.

Scores are pure projections over one wide row per group (built with left
joins on the group key), so the whole scoring step is a single codegen'd
``Project``: no Python runs per row. Rules and weights are literals folded
into the plan.

Null handling follows the published rules: a clamp turns null (and NaN)
into its lower bound, and a missing flag counts as false. ``greatest`` and
``least`` alone would turn null into the upper bound, so every clamp
coalesces first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.config import HIGH_AT, MEDIUM_AT, ScoringConfig
from shortfall.functions.text import number
from shortfall.operators.demand import DEMAND_COLUMNS
from shortfall.operators.recalls import RECALL_COLUMNS
from shortfall.operators.supply import SUPPLY_COLUMNS

SCORE_COLUMNS = (
    "shortage_group_key",
    "supply_score",
    "demand_score",
    "recall_score",
    "global_shortage_score",
    "price_or_exit_score",
    "total_risk_score",
    "risk_level",
    "risk_explanation",
)

COMPONENTS = ("supply_score", "demand_score", "recall_score", "global_shortage_score", "price_or_exit_score")
EXTERNAL_COLUMNS = ("global_shortage_score", "price_or_exit_score")

# Explanation phrases, in the order they appear in a sentence.
PHRASE_HIGH_SUPPLY = "high supply fragility"
PHRASE_MODERATE_SUPPLY = "moderate supply fragility"
PHRASE_HIGH_DEMAND = "high demand pressure"
PHRASE_MODERATE_DEMAND = "moderate demand pressure"
PHRASE_STRONG_RECALL = "strong recall signal"
PHRASE_SOME_RECALL = "some recall signal"
PHRASE_GLOBAL = "global shortage signal"
PHRASE_PRICE = "price or market-exit signal"
SENTENCE_PREFIX = "Rule-based score reflects "
SENTENCE_NONE = "Low current rule-based signal across available features."


def _num(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def clamp(c: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Limit to ``[lo, hi]``; null and NaN become ``lo``."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), F.coalesce(_num(c), F.lit(lo))))


def unit(c: Column) -> Column:
    return clamp(c, 0.0, 1.0)


def flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def any_not_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNotNull()
    return out


def assemble_features(
    master: DataFrame,
    supply: DataFrame | None,
    demand: DataFrame | None,
    recall: DataFrame | None,
    external: DataFrame | None = None,
) -> DataFrame:
    """One wide row per master group with every feature that exists.

    A missing feature table is simply absent: its component is then
    unavailable for every group. ``external`` may carry
    ``global_shortage_score`` and ``price_or_exit_score`` per group.
    """
    df = master.select("shortage_group_key").distinct()
    for table, cols in ((supply, SUPPLY_COLUMNS), (demand, DEMAND_COLUMNS), (recall, RECALL_COLUMNS)):
        if table is not None:
            df = df.join(table.select(*cols), "shortage_group_key", "left")
        else:
            df = df.select("*", *[F.lit(None).alias(c) for c in cols[1:]])
    if external is not None:
        ext = external.select(
            "shortage_group_key",
            *[(F.col(c) if c in external.columns else F.lit(None)).cast("double").alias(c) for c in EXTERNAL_COLUMNS],
        )
        df = df.join(ext, "shortage_group_key", "left")
    else:
        df = df.select("*", *[F.lit(None).cast("double").alias(c) for c in EXTERNAL_COLUMNS])
    return df.select(
        "*",
        any_not_null(list(SUPPLY_COLUMNS[1:])).alias("supply_available"),
        any_not_null(list(DEMAND_COLUMNS[1:])).alias("demand_available"),
        any_not_null(list(RECALL_COLUMNS[1:])).alias("recall_available"),
        _num(F.col("global_shortage_score")).isNotNull().alias("global_shortage_available"),
        _num(F.col("price_or_exit_score")).isNotNull().alias("price_or_exit_available"),
    )


def supply_score(cfg: ScoringConfig) -> Column:
    r = cfg.supply
    active = F.col("active_license_count")
    base = (
        F.when(active.isNull() | (active <= 0), r.missing_or_zero_points)
        .when(active == 1, r.single_license_points)
        .when(active == 2, r.two_license_points)
        .otherwise(r.three_or_more_points)
    )
    score = (
        base
        + F.when(flag(F.col("single_supplier_flag")), r.single_supplier_points).otherwise(0.0)
        + unit(F.col("import_manufacturer_ratio")) * r.import_manufacturer_ratio_max_points
        + F.coalesce(F.col("expiring_license_count"), F.lit(0)) * r.expiring_license_points_each
    )
    return F.when(F.col("supply_available"), clamp(score, 0.0, r.max_score)).otherwise(0.0)


def demand_score(cfg: ScoringConfig) -> Column:
    r = cfg.demand
    growth = _num(F.col("claim_qty_yoy_growth"))
    cv = _num(F.col("claim_qty_3y_cv"))
    score = (
        unit(F.col("demand_rank_percentile")) * r.demand_rank_percentile_max_points
        + unit(F.col("demand_share_within_group")) * r.demand_share_within_group_max_points
        + F.when(growth > 0, unit(growth / r.yoy_growth_full_points_at) * r.yoy_growth_max_points).otherwise(0.0)
        + F.when(cv > 0, unit(cv / r.three_year_cv_full_points_at) * r.three_year_cv_max_points).otherwise(0.0)
    )
    return F.when(F.col("demand_available"), clamp(score, 0.0, r.max_score)).otherwise(0.0)


def recall_score(cfg: ScoringConfig) -> Column:
    r = cfg.recall
    score = (
        F.coalesce(F.col("recall_count_12m"), F.lit(0)) * r.recall_12m_points_each
        + F.coalesce(F.col("recall_count_24m"), F.lit(0)) * r.recall_24m_points_each
        + F.when(flag(F.col("severe_recall_flag")), r.severe_recall_points).otherwise(0.0)
    )
    return F.when(F.col("recall_available"), clamp(score, 0.0, r.max_score)).otherwise(0.0)


def component_scores(features: DataFrame, cfg: ScoringConfig | None = None) -> DataFrame:
    """Supply, demand and recall scores (0 when unavailable), the clamped
    external scores, and the five availability flags."""
    cfg = cfg or ScoringConfig()
    return features.select(
        "shortage_group_key",
        supply_score(cfg).alias("supply_score"),
        demand_score(cfg).alias("demand_score"),
        recall_score(cfg).alias("recall_score"),
        clamp(F.col("global_shortage_score")).alias("global_shortage_score"),
        clamp(F.col("price_or_exit_score")).alias("price_or_exit_score"),
        "supply_available",
        "demand_available",
        "recall_available",
        "global_shortage_available",
        "price_or_exit_available",
    )


def _available(component: str) -> str:
    return component.replace("_score", "_available")


def weighted_total(weights: dict) -> Column:
    """Weighted mean of the available components, clamped to 0-100; 0 when
    the available weights sum to 0 or less. Unlisted components weigh 0."""
    num = F.lit(0.0)
    den = F.lit(0.0)
    for comp in COMPONENTS:
        w = float(weights.get(comp, 0.0))
        avail = F.col(_available(comp))
        num = num + F.when(avail, F.col(comp) * w).otherwise(0.0)
        den = den + F.when(avail, F.lit(w)).otherwise(0.0)
    return F.when(den > 0, clamp(num / den)).otherwise(0.0)


def risk_level(total: Column) -> Column:
    return F.when(total >= HIGH_AT, "High").when(total >= MEDIUM_AT, "Medium").otherwise("Low")


def risk_explanation() -> Column:
    """One sentence naming the components that fired."""
    s, d, r = F.col("supply_score"), F.col("demand_score"), F.col("recall_score")
    phrases = F.concat_ws(
        ", ",
        F.when(s >= 70, PHRASE_HIGH_SUPPLY).when(s >= 40, PHRASE_MODERATE_SUPPLY),
        F.when(d >= 70, PHRASE_HIGH_DEMAND).when(d >= 40, PHRASE_MODERATE_DEMAND),
        F.when(r >= 70, PHRASE_STRONG_RECALL).when(r > 0, PHRASE_SOME_RECALL),
        F.when(F.col("global_shortage_score") > 0, PHRASE_GLOBAL),
        F.when(F.col("price_or_exit_score") > 0, PHRASE_PRICE),
    )
    return F.when(phrases == "", SENTENCE_NONE).otherwise(F.concat(F.lit(SENTENCE_PREFIX), phrases, F.lit(".")))


def scores_from_components(components: DataFrame, weights: dict | None = None) -> DataFrame:
    total = weighted_total(weights if weights is not None else ScoringConfig().weights)
    return components.withColumn("total_risk_score", total).select(
        "shortage_group_key",
        "supply_score",
        "demand_score",
        "recall_score",
        "global_shortage_score",
        "price_or_exit_score",
        "total_risk_score",
        risk_level(F.col("total_risk_score")).alias("risk_level"),
        risk_explanation().alias("risk_explanation"),
    )


def risk_scores(
    master: DataFrame,
    supply: DataFrame | None,
    demand: DataFrame | None,
    recall: DataFrame | None,
    cfg: ScoringConfig | None = None,
    external: DataFrame | None = None,
) -> DataFrame:
    """Scores, level and explanation for every master group."""
    cfg = cfg or ScoringConfig()
    comps = component_scores(assemble_features(master, supply, demand, recall, external), cfg)
    return scores_from_components(comps, cfg.weights)


def feed_signals(feed: DataFrame, master: DataFrame) -> DataFrame:
    """An outside feed's scores per shortage group, null where it has none.

    A group takes both scores from the feed's row for its smallest drug code; the
    group's other codes don't stand in for it. Scores are limited to 0-100, and
    text that is no finite number is no score.
    """
    def score(c: str) -> Column:
        n = number(c)
        return F.when(F.abs(n) < float("inf"), clamp(n)).alias(c)

    first = master.groupBy("shortage_group_key").agg(F.min("drug_code").alias("drug_code"))
    rows = feed.select("drug_code", *map(score, EXTERNAL_COLUMNS))
    return first.join(rows, "drug_code", "left").select("shortage_group_key", *EXTERNAL_COLUMNS)


def signal_impact(components: DataFrame, weights: dict) -> DataFrame:
    """Each group's total and level without and with the outside scores that ``components`` hold."""
    own = {k: w for k, w in weights.items() if k not in EXTERNAL_COLUMNS}
    totals = components.withColumn("total_before", weighted_total(own)).withColumn("total_after", weighted_total(weights))
    return totals.select(
        "shortage_group_key", *EXTERNAL_COLUMNS, "total_before", "total_after",
        risk_level(F.col("total_before")).alias("level_before"), risk_level(F.col("total_after")).alias("level_after"),
    )


def safer_alternatives(scores: DataFrame, master: DataFrame, supply: DataFrame, demand: DataFrame) -> DataFrame:
    """For each group of high risk, the groups of the same substance that are not, still have an active license, and could take over.

    Groups are compared by the ATC code of their smallest drug code. Alternatives
    are added up per code before they meet the groups, so no pairs are formed.
    """
    attributes = master.groupBy("shortage_group_key").agg(F.min_by("atc_code", "drug_code").alias("atc_code"))
    groups = (
        scores.select("shortage_group_key", "total_risk_score", "risk_level")
        .join(attributes, "shortage_group_key")
        .join(supply.select("shortage_group_key", "active_license_count"), "shortage_group_key", "left")
        .join(demand.select("shortage_group_key", F.col("total_claim_qty_latest_year").alias("demand_qty")), "shortage_group_key", "left")
        .withColumn("demand_qty", F.coalesce("demand_qty", F.lit(0.0)))
    )
    safer = groups.where("risk_level <> 'High' and active_license_count >= 1").groupBy("atc_code").agg(
        F.count("*").alias("alternatives"), F.sum("demand_qty").alias("alternative_qty")
    )
    return groups.where("risk_level = 'High'").join(safer, "atc_code", "left").select(
        "shortage_group_key", "atc_code", "total_risk_score", "demand_qty",
        F.coalesce("alternatives", F.lit(0)).alias("alternatives"),
        F.coalesce("alternative_qty", F.lit(0.0)).alias("alternative_qty"),
        F.try_divide("demand_qty", "alternative_qty").alias("extra_load"),
    )
