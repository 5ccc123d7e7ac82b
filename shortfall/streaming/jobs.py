"""Streaming jobs: recall features and annual demand kept current as new
recall lines and claims arrive as files.

Late rows (dated before rows already seen) need no special handling: the
features are counts against a fixed as-of date, not event-time windows, so
every row is folded in whenever it arrives and nothing is dropped by a
watermark. The master is a static table: recalls and claims meet it only after
all batches are summed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators import demand as D
from shortfall.operators import recalls as R
from shortfall.streaming.deltas import read_deltas, run_to_end

RECALL_DELTA_SCHEMA = "keys array<string>, match_name string, c12 bigint, c24 bigint, severe boolean, latest date"
CLAIM_DELTA_SCHEMA = "claim_year int, drug_code string, qty decimal(38,12), qty_large double"


def recall_features_from_deltas(spark: SparkSession, sink_dir: str, master: DataFrame) -> DataFrame:
    """Current recall features for every master group from all committed epochs."""
    totals = [F.sum("c12").alias("c12"), F.sum("c24").alias("c24"), F.bool_or("severe").alias("severe"), F.max("latest").alias("latest")]
    sums = read_deltas(spark, sink_dir, RECALL_DELTA_SCHEMA).groupBy("keys", "match_name").agg(*totals)
    any_high = F.bool_or(F.col("match_confidence") == "high").alias("any_high")
    per_group = R.matched_sums(sums, master).groupBy("shortage_group_key").agg(*totals, any_high)
    groups = master.select("shortage_group_key").distinct()
    return groups.join(per_group, "shortage_group_key", "left").select(
        "shortage_group_key",
        F.coalesce("c12", F.lit(0)).cast("bigint").alias("recall_count_12m"),
        F.coalesce("c24", F.lit(0)).cast("bigint").alias("recall_count_24m"),
        F.coalesce("severe", F.lit(False)).alias("severe_recall_flag"),
        F.col("latest").alias("latest_recall_date"),
        F.when(F.col("any_high"), "high").when(F.col("any_high").isNotNull(), "low").otherwise("none").alias(
            "match_confidence"
        ),
    )


def stream_recall_features(spark: SparkSession, recall_stream: DataFrame, master: DataFrame,
                           as_of: str | _dt.date, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Fold every available recall file into the feature deltas, then return
    the current features."""
    run_to_end(recall_stream, lambda batch: R.recalls_by_match(batch, as_of), sink_dir, checkpoint_dir)
    return recall_features_from_deltas(spark, sink_dir, master)


def claim_partials(batch: DataFrame) -> DataFrame:
    """Per ``(year, code)`` quantity of one micro-batch of claims."""
    return D.claims_per_code(batch).select("claim_year", "drug_code", "qty", "qty_large")


def annual_demand_from_deltas(spark: SparkSession, sink_dir: str, master: DataFrame) -> DataFrame:
    """Current claimed quantity and distinct codes per group and year."""
    per_code = read_deltas(spark, sink_dir, CLAIM_DELTA_SCHEMA).groupBy("claim_year", "drug_code").agg(
        F.sum("qty").alias("qty"), F.sum("qty_large").alias("qty_large")
    )
    return D.annual_group_demand_table(per_code.join(D.code_groups(master), "drug_code"))


def stream_annual_demand(spark: SparkSession, claims_stream: DataFrame, master: DataFrame,
                         sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Fold every available claims file into the demand deltas, then return
    the current annual demand per group."""
    run_to_end(claims_stream, claim_partials, sink_dir, checkpoint_dir)
    return annual_demand_from_deltas(spark, sink_dir, master)
