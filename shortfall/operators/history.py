"""Risk scores of every shortage group at a series of as-of dates.

Only two feature families move with the as-of date: licenses that are
active or expiring (supply), and recalls inside the trailing 12 and 24
months (recall). Demand, manufacturers, imports, severity and the latest
recall date do not. So the history is one pass over each input, not one
pipeline run per date:

* per group and license, one ``bool_or`` per date says whether any of its
  products holds it active or expiring then; per group these become counts
  with ``count_if``. Two plain aggregations, both combined map-side, with no
  distinct aggregate to expand the rows once per date;
* per group and recall line, the recall's date; per group, one ``count_if``
  per date and window;
* the per-group wide row is then exploded into one row per date (an array
  of the dates' structs, not a join with a table of dates) and scored with
  the same column expressions as the single-date scores.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.config import ScoringConfig
from shortfall.functions import text as T
from shortfall.functions.dates import as_date, slash_date
from shortfall.operators import scoring as S
from shortfall.operators.demand import DEMAND_COLUMNS
from shortfall.operators.supply import EXPIRING_WITHIN_DAYS, import_dependence

HISTORY_COLUMNS = (
    "shortage_group_key",
    "as_of_date",
    "supply_score",
    "demand_score",
    "recall_score",
    "total_risk_score",
    "risk_level",
)


def quarter_ends(last: str | _dt.date, quarters: int) -> list[str]:
    """``quarters`` dates, oldest first: ``last`` itself and the quarter ends
    before it. No date lies after ``last``."""
    d = last if isinstance(last, _dt.date) else _dt.date.fromisoformat(last)
    out = [d.isoformat()]
    y, m = d.year, (d.month - 1) // 3 * 3
    while len(out) < quarters:
        if m == 0:
            y, m = y - 1, 12
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append((nxt - _dt.timedelta(days=1)).isoformat())
        m -= 3
    return sorted(out)


def _supply_by_date(lmaster: DataFrame, dates: Sequence[str], window_days: int) -> DataFrame:
    expiry = slash_date("license_expiry_date")
    lic = T.supplier_label("license_no")
    flags = []
    for i, d in enumerate(dates):
        a = as_date(d)
        flags.append(F.bool_or(expiry.isNull() | (expiry >= a)).alias(f"act{i}"))
        flags.append(F.bool_or(F.coalesce(expiry.between(a, F.date_add(a, window_days)), F.lit(False))).alias(f"exp{i}"))
    per_license = (
        lmaster.where(F.col("license_no").isNotNull())
        .groupBy("shortage_group_key", lic.alias("lic"))
        .agg(*flags)
    )
    counts = per_license.groupBy("shortage_group_key").agg(
        *[F.count_if(F.col("lic").isNotNull() & F.col(f"{k}{i}")).alias(f"{k}{i}")
          for i in range(len(dates)) for k in ("act", "exp")]
    )
    makers = import_dependence(lmaster).select(
        "shortage_group_key", "manufacturer_count", "import_manufacturer_ratio",
        (F.col("manufacturer_count") == 1).alias("single_supplier_flag"),
    )
    return makers.join(counts, "shortage_group_key", "left")


def _recall_by_date(matched: DataFrame, dates: Sequence[str]) -> DataFrame:
    per_line = matched.groupBy("shortage_group_key", "src_line").agg(
        F.max("recall_date").alias("d"),
        F.bool_or("is_severe").alias("severe"),
        F.bool_or(F.col("match_confidence") == "high").alias("high"),
    )
    d = F.col("d")
    counts = []
    for i, day in enumerate(dates):
        a = as_date(day)
        counts.append(F.count_if(d.between(F.add_months(a, -12), a)).alias(f"c12_{i}"))
        counts.append(F.count_if(d.between(F.add_months(a, -24), a)).alias(f"c24_{i}"))
    return per_line.groupBy("shortage_group_key").agg(
        *counts,
        F.coalesce(F.bool_or("severe"), F.lit(False)).alias("severe_recall_flag"),
        F.max("d").alias("latest_recall_date"),
        F.when(F.bool_or("high"), "high").otherwise("low").alias("match_confidence"),
    )


def score_history(
    lmaster: DataFrame,
    demand: DataFrame,
    matched: DataFrame,
    dates: Sequence[str | _dt.date],
    cfg: ScoringConfig | None = None,
    window_days: int = EXPIRING_WITHIN_DAYS,
) -> DataFrame:
    """Component scores, total and level of every master group at each date.

    ``lmaster`` is the linked master (with the linked license's raw expiry
    date), ``demand`` the demand features, ``matched`` the matched recall
    events (``src_line``, group, confidence, date, severity). Each row equals
    the single-date score of that group with that as-of date.
    """
    cfg = cfg or ScoringConfig()
    days = [d.isoformat() if isinstance(d, _dt.date) else d for d in dates]
    groups = lmaster.select("shortage_group_key").distinct()
    wide = (
        groups.join(_supply_by_date(lmaster, days, window_days), "shortage_group_key", "left")
        .join(demand.select(*DEMAND_COLUMNS), "shortage_group_key", "left")
        .join(_recall_by_date(matched, days), "shortage_group_key", "left")
    )
    per_date = F.array(*[
        F.struct(
            as_date(day).alias("as_of_date"),
            F.coalesce(F.col(f"act{i}"), F.lit(0)).cast("bigint").alias("active_license_count"),
            F.coalesce(F.col(f"exp{i}"), F.lit(0)).cast("bigint").alias("expiring_license_count"),
            F.coalesce(F.col(f"c12_{i}"), F.lit(0)).cast("bigint").alias("recall_count_12m"),
            F.coalesce(F.col(f"c24_{i}"), F.lit(0)).cast("bigint").alias("recall_count_24m"),
        )
        for i, day in enumerate(days)
    ])
    long = wide.select(
        "shortage_group_key",
        "manufacturer_count",
        "import_manufacturer_ratio",
        "single_supplier_flag",
        *DEMAND_COLUMNS[1:],
        F.coalesce("severe_recall_flag", F.lit(False)).alias("severe_recall_flag"),
        "latest_recall_date",
        F.coalesce("match_confidence", F.lit("none")).alias("match_confidence"),
        F.explode(per_date).alias("t"),
    ).select("*", "t.*").drop("t")
    feats = long.select(
        "*",
        F.lit(True).alias("supply_available"),
        S.any_not_null(list(DEMAND_COLUMNS[1:])).alias("demand_available"),
        F.lit(True).alias("recall_available"),
        F.lit(None).cast("double").alias("global_shortage_score"),
        F.lit(None).cast("double").alias("price_or_exit_score"),
        F.lit(False).alias("global_shortage_available"),
        F.lit(False).alias("price_or_exit_available"),
    )
    comps = feats.select(
        "shortage_group_key",
        "as_of_date",
        S.supply_score(cfg).alias("supply_score"),
        S.demand_score(cfg).alias("demand_score"),
        S.recall_score(cfg).alias("recall_score"),
        *[F.col(c) for c in ("global_shortage_score", "price_or_exit_score")],
        "supply_available", "demand_available", "recall_available",
        "global_shortage_available", "price_or_exit_available",
    ).withColumns({c: S.clamp(F.col(c)) for c in ("global_shortage_score", "price_or_exit_score")})
    total = S.weighted_total(cfg.weights)
    return comps.withColumn("total_risk_score", total).select(
        *HISTORY_COLUMNS[:-1], S.risk_level(F.col("total_risk_score")).alias("risk_level")
    )
