"""What-if questions: a manufacturer stops, recalled products leave the market.

Removing one manufacturer at a time would mean one scoring run each. Instead,
every supply feature is a count that splits by manufacturer, so what is left of a
group is its total less the manufacturer's own part, for all pairs at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.config import ScoringConfig
from shortfall.functions import text as T
from shortfall.functions.dates import as_date, notice_date
from shortfall.operators import scoring as S
from shortfall.operators.demand import quantity
from shortfall.operators.supply import license_activity

LEVELS = ("Low", "Medium", "High")


def supply_without(lmaster: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Supply features of every group without each of its manufacturers.

    One row per ``(shortage_group_key, manufacturer)``, with ``had_active`` and
    ``has_active`` (an active license before and after) and ``rows_left``. Rows
    without a manufacturer stay in every case. A license that several
    manufacturers' rows share is gone only with the last of them.
    """
    activity = license_activity(lmaster, as_of).select("drug_code", "is_active", "is_expiring")
    rows = lmaster.join(activity, "drug_code").select(
        "shortage_group_key", "drug_code", "is_active", "is_expiring",
        T.supplier_label("manufacturer").alias("manufacturer"),
        T.supplier_label("country").alias("country"),
        T.supplier_label("license_no").alias("license"),
    )
    pair = ["shortage_group_key", "manufacturer"]
    # a license counts for a manufacturer only if nobody else's row has it
    held = rows.where(F.col("license").isNotNull() & (F.col("is_active") | F.col("is_expiring"))).groupBy("shortage_group_key", "license").agg(
        *(F.struct(
            F.bool_or(flag).alias("counts"),
            F.min(F.when(F.col(flag), F.coalesce("manufacturer", F.lit("")))).alias("first"),
            F.max(F.when(F.col(flag), F.coalesce("manufacturer", F.lit("")))).alias("last"),
        ).alias(flag) for flag in ("is_active", "is_expiring"))
    )
    own = None
    for flag, name in (("is_active", "own_active"), ("is_expiring", "own_expiring")):
        alone = held.where(f"{flag}.counts and {flag}.first = {flag}.last and {flag}.first <> ''")
        counted = alone.groupBy("shortage_group_key", F.col(f"{flag}.first").alias("manufacturer")).agg(F.count("*").alias(name))
        own = counted if own is None else own.join(counted, pair, "full")
    licenses = held.groupBy("shortage_group_key").agg(
        F.count_if("is_active.counts").alias("active"), F.count_if("is_expiring.counts").alias("expiring")
    )
    parts = rows.groupBy(*pair).agg(
        F.count("*").alias("rows"), F.count_if("is_active").alias("active_rows"), F.min_by("country", "drug_code").alias("country")
    ).withColumn("imported", (F.col("manufacturer").isNotNull() & T.is_imported("country")).cast("long"))
    totals = parts.groupBy("shortage_group_key").agg(
        F.sum("rows").alias("all_rows"), F.sum("active_rows").alias("all_active_rows"),
        F.count("manufacturer").alias("makers"), F.sum("imported").alias("all_imported"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    makers = F.col("makers") - 1
    return (
        parts.where("manufacturer is not null")
        .join(totals, "shortage_group_key")
        .join(licenses, "shortage_group_key", "left")
        .join(own, pair, "left")
        .select(
            *pair,
            (zero("active") - zero("own_active")).alias("active_license_count"),
            makers.alias("manufacturer_count"),
            F.coalesce(F.try_divide((F.col("all_imported") - F.col("imported")).cast("double"), makers), F.lit(0.0)).alias("import_manufacturer_ratio"),
            (makers == 1).alias("single_supplier_flag"),
            (zero("expiring") - zero("own_expiring")).alias("expiring_license_count"),
            (F.col("all_active_rows") > 0).alias("had_active"),
            (F.col("all_active_rows") > F.col("active_rows")).alias("has_active"),
            (F.col("all_rows") - F.col("rows")).alias("rows_left"),
        )
    )


def manufacturer_exits(lmaster: DataFrame, components: DataFrame, demand: DataFrame, as_of: str | _dt.date,
                       cfg: ScoringConfig | None = None) -> DataFrame:
    """Per manufacturer, what happens to its groups if it stops.

    A group is lost if it has an active license now and none afterwards; of the
    others that keep any product, those whose risk level goes up are raised.
    ``components`` are the groups' component scores as things stand.
    """
    cfg = cfg or ScoringConfig()
    level = lambda: F.array_position(F.array(*map(F.lit, LEVELS)), S.risk_level(S.weighted_total(cfg.weights)))
    now = components.withColumn("level_now", level()).drop("supply_score", "supply_available")
    after = supply_without(lmaster, as_of).withColumn("supply_available", F.lit(True))
    lost = F.col("had_active") & ~F.col("has_active")
    return (
        after.withColumn("supply_score", S.supply_score(cfg))
        .join(now, "shortage_group_key")
        .join(demand.select("shortage_group_key", "total_claim_qty_latest_year"), "shortage_group_key", "left")
        .withColumn("level_after", level())
        .groupBy("manufacturer")
        .agg(
            F.count("*").alias("groups"),
            F.count_if(lost).alias("lost_groups"),
            F.sum(F.when(lost, F.coalesce("total_claim_qty_latest_year", F.lit(0.0))).otherwise(0.0)).alias("lost_qty"),
            F.count_if(~lost & (F.col("rows_left") > 0) & (F.col("level_after") > F.col("level_now"))).alias("raised_groups"),
        )
    )


def recalled_codes(recalls: DataFrame, master: DataFrame, as_of: str | _dt.date, months: int = 12) -> DataFrame:
    """Distinct drug codes whose own product a recall of the last ``months`` months names.

    By license key; by product name only for recalls that carry no key.
    """
    day = as_date(as_of)
    recent = recalls.where(notice_date("notice_date").between(F.add_months(day, -months), day)).select(
        T.license_key_list("license_numbers").alias("keys"), T.match_name("product").alias("name")
    )
    keys = recent.select(F.explode("keys").alias("key")).distinct()
    names = recent.where((F.size("keys") == 0) & F.col("name").isNotNull()).select("name").distinct()
    by_key = master.select("drug_code", T.license_key("license_no").alias("key")).join(keys, "key", "left_semi")
    by_name = master.select("drug_code", T.match_name("product_name").alias("name")).join(names, "name", "left_semi")
    return by_key.select("drug_code").union(by_name.select("drug_code")).distinct()


def recall_gaps(recalls: DataFrame, lmaster: DataFrame, linked_claims: DataFrame, latest_year, as_of: str | _dt.date) -> DataFrame:
    """Per group with a recently recalled product: the demand such products served, and what is left beside them."""
    qty = linked_claims.where(F.col("claim_year") == latest_year).select("shortage_group_key", "drug_code", quantity().alias("qty"))
    hit = recalled_codes(recalls, lmaster, as_of).withColumn("is_hit", F.lit(True))
    active = license_activity(lmaster, as_of).select("drug_code", "is_active")
    codes = (
        lmaster.select("drug_code", "shortage_group_key", T.supplier_label("manufacturer").alias("maker"))
        .join(active, "drug_code")
        .join(hit, "drug_code", "left")
        .join(qty, ["shortage_group_key", "drug_code"], "left")
        .withColumn("is_hit", F.col("is_hit").isNotNull())
        .withColumn("qty", F.coalesce("qty", F.lit(0.0)))
    )
    left = ~F.col("is_hit") & F.col("is_active")
    return (
        codes.groupBy("shortage_group_key")
        .agg(
            F.count_if("is_hit").alias("hit_codes"),
            F.sum(F.when(F.col("is_hit"), F.col("qty")).otherwise(0.0)).alias("hit_qty"),
            F.sum("qty").alias("all_qty"),
            F.count_if(left).alias("left_codes"),
            F.count_distinct(F.when(left, F.col("maker"))).alias("left_manufacturers"),
        )
        .where("hit_codes > 0")
        .select(
            "shortage_group_key", "hit_codes", "hit_qty",
            F.when(F.col("all_qty") != 0, F.col("hit_qty") / F.col("all_qty")).otherwise(0.0).alias("hit_share"),
            "left_codes", "left_manufacturers", (F.col("left_codes") == 0).alias("no_alternative"),
        )
    )


def recall_outcomes(scores: DataFrame, matched: DataFrame, as_of: str | _dt.date, months: int = 12) -> DataFrame:
    """Per risk level at ``as_of``, the groups that were recalled in the months after it.

    ``matched`` are all recalls by group. Every level has a row, also without groups.
    """
    day = as_date(as_of)
    later = matched.where((F.col("recall_date") > day) & (F.col("recall_date") <= F.add_months(day, months)))
    recalled = later.groupBy("shortage_group_key").agg(F.bool_or("is_severe").alias("severe"))
    found = scores.select("shortage_group_key", "risk_level").join(recalled, "shortage_group_key", "left").groupBy("risk_level").agg(
        F.count("*").alias("groups"), F.count("severe").alias("recalled_groups"), F.count_if("severe").alias("severe_groups")
    )
    levels = scores.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, reversed(LEVELS)))).alias("risk_level"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return levels.join(found, "risk_level", "left").select(
        "risk_level", count("groups"), count("recalled_groups"), count("severe_groups"),
        F.try_divide(F.col("recalled_groups").cast("double"), F.col("groups")).alias("recalled_share"),
    )


def merged_strengths(master: DataFrame) -> DataFrame:
    """Groups that hold products of different strengths, one row per strength.

    The group key drops zeros that follow a decimal point, so 0.05 mg and 0.5 mg
    share a group; here strengths are told apart by their decimal values.
    """
    codes = master.select("shortage_group_key", "drug_code", T.true_strength("strength").alias("true_strength")).where("true_strength is not null")
    found = codes.groupBy("shortage_group_key", "true_strength").agg(F.count_distinct("drug_code").alias("codes"))
    several = F.count("*").over(Window.partitionBy("shortage_group_key"))
    return found.withColumn("strengths", several).where("strengths > 1").drop("strengths")
