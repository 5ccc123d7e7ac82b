"""Demand features per shortage group from annual reimbursement claims.

Claims are summed per ``(drug_code, claim_year)`` before they meet the
master, so the join sees one row per code and year however many repeated
or hot claim rows exist. Ordinary quantities are summed as decimals: the sum
is then exact and independent of the order partitions arrive in, so equal
totals stay equal and rank ties never split.

The latest claim year is one global aggregate; it enters the plans as a
scalar subquery, never through a collect or a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.functions.ranking import approx_tie_averaged_percentile, tie_averaged_percentile
from shortfall.sources.raw import require_columns

# Quantities up to ORDINARY_QTY are summed in this type, which makes sums exact and
# independent of row order. Larger ones, which the type could not hold in any number,
# are summed apart as doubles and added at the end.
QTY_DECIMAL = "decimal(38,12)"
ORDINARY_QTY = 1e14

# Preferred quantity column first: the total including bundled payments.
QTY_COLUMNS = ("bundled_qty_total", "qty_total")

DEMAND_COLUMNS = (
    "shortage_group_key",
    "total_claim_qty_latest_year",
    "demand_rank_percentile",
    "demand_share_within_group",
    "claim_qty_yoy_growth",
    "claim_qty_3y_cv",
)


def quantity_column(claims: DataFrame) -> str:
    """The quantity column to use, chosen once per table."""
    for c in QTY_COLUMNS:
        if c in claims.columns:
            return c
    raise ValueError("claims lack a quantity column: " + " or ".join(QTY_COLUMNS))


def _ordinary(c: Column) -> Column:
    """Quantity text as an exact decimal; 0 for a very large one, or none."""
    n = T.number(c)
    exact = F.when(F.abs(n) <= ORDINARY_QTY, F.coalesce(c.try_cast(QTY_DECIMAL), n.try_cast(QTY_DECIMAL)))
    return F.coalesce(exact, F.lit(0).cast(QTY_DECIMAL))


def _large(c: Column) -> Column:
    """A very large quantity as a double, else 0."""
    n = T.number(c)
    return F.when(F.abs(n) > ORDINARY_QTY, n).otherwise(F.lit(0.0))


def quantity(ordinary: Column | str = "qty", large: Column | str = "qty_large") -> Column:
    """A quantity, or a sum of them, from its two parts."""
    col = lambda c: F.col(c) if isinstance(c, str) else c
    return col(ordinary).cast("double") + col(large)


def claims_typed(claims: DataFrame) -> DataFrame:
    """Typed claims, the quantity also in two parts that sum exactly (``qty``,
    ``qty_large``); rows without year or code dropped."""
    require_columns(claims, ("claim_year", "drug_code"), "claims")
    qty_col = quantity_column(claims)
    year = T.number("claim_year").try_cast("int")
    return claims.select(
        "src_line",
        year.alias("claim_year"),
        T.blank_to_null("drug_code").alias("drug_code"),
        _ordinary(F.col(qty_col)).alias("qty"),
        _large(F.col(qty_col)).alias("qty_large"),
        F.coalesce(T.number(qty_col), F.lit(0.0)).alias("claim_qty"),
    ).where(F.col("claim_year").isNotNull() & F.col("drug_code").isNotNull())


def claims_clean(claims: DataFrame) -> DataFrame:
    """Typed claims: whole-number year, stripped code, preferred quantity as a
    double. Repeated rows stay."""
    return claims_typed(claims).select("src_line", "claim_year", "drug_code", "claim_qty")


def code_groups(master: DataFrame) -> DataFrame:
    """Distinct ``(drug_code, shortage_group_key)`` pairs of the master."""
    return master.select("drug_code", "shortage_group_key").distinct()


def claims_per_code(claims: DataFrame) -> DataFrame:
    """The two parts of the claimed quantity and the number of claim rows per code and year."""
    return claims_typed(claims).groupBy("drug_code", "claim_year").agg(
        F.sum("qty").alias("qty"), F.sum("qty_large").alias("qty_large"), F.count("*").alias("claim_rows")
    )


def linked_claims(claims: DataFrame, master: DataFrame) -> DataFrame:
    """Claims summed per code and year, then linked to their groups.

    One row per ``(group, year, code)`` with the two parts of its quantity and
    the number of raw claim rows behind it. Unknown codes drop out.
    """
    return claims_per_code(claims).join(code_groups(master), "drug_code")


def latest_year(linked: DataFrame) -> Column:
    """The greatest claim year after linking, as a scalar subquery."""
    return linked.select(F.max("claim_year")).scalar()


def annual_group_demand(linked: DataFrame) -> DataFrame:
    """Claimed quantity and distinct claimed codes per group and year."""
    return linked.groupBy("shortage_group_key", "claim_year").agg(
        quantity(F.sum("qty"), F.sum("qty_large")).alias("qty"), F.count("*").alias("codes")
    )


def annual_group_demand_table(linked: DataFrame) -> DataFrame:
    """:func:`annual_group_demand` under its published column names."""
    return annual_group_demand(linked).withColumnRenamed("qty", "claim_qty")


def claim_year_coverage(linked: DataFrame) -> DataFrame:
    """Each linked claim year, whether it is the latest, and its claim rows."""
    latest = latest_year(linked)
    return linked.groupBy("claim_year").agg(F.sum("claim_rows").alias("claim_rows")).select(
        "claim_year", (F.col("claim_year") == latest).alias("is_latest"), "claim_rows"
    )


def latest_totals(annual: DataFrame, latest: Column) -> DataFrame:
    return annual.where(F.col("claim_year") == latest).select(
        "shortage_group_key", F.col("qty").alias("total")
    )


def demand_percentile(annual: DataFrame, latest: Column) -> DataFrame:
    """Tie-averaged ascending percentile of each group's latest-year total."""
    ranked = tie_averaged_percentile(latest_totals(annual, latest), "shortage_group_key", "total",
                                     "demand_rank_percentile")
    return ranked.select(
        "shortage_group_key",
        F.col("total").alias("total_claim_qty_latest_year"),
        "demand_rank_percentile",
    )


def approx_demand_percentile(annual: DataFrame, latest: Column, buckets: int = 128) -> DataFrame:
    """Approximate percentile for very many groups: no sort, error near
    ``1 / (2 * buckets)``, never decreasing in the total."""
    ranked = approx_tie_averaged_percentile(latest_totals(annual, latest), "shortage_group_key", "total",
                                            "approx_percentile", buckets)
    return ranked.select(
        "shortage_group_key",
        F.col("total").alias("total_claim_qty_latest_year"),
        "approx_percentile",
    )


def top_product_share(linked: DataFrame, latest: Column) -> DataFrame:
    """Largest share one code has of its group's latest-year quantity (0 when
    the group total is 0), and the smallest code that attains it."""
    agg = (
        linked.where(F.col("claim_year") == latest)
        .groupBy("shortage_group_key")
        .agg(
            F.max(quantity()).alias("top"),
            quantity(F.sum("qty"), F.sum("qty_large")).alias("total"),
            # The smallest code among those with the largest quantity, so reruns agree.
            F.min_by("drug_code", F.struct(-quantity(), F.col("drug_code"))).alias("top_drug_code"),
        )
    )
    share = F.when(F.col("total") != 0, F.col("top") / F.col("total")).otherwise(0.0)
    return agg.select("shortage_group_key", share.alias("demand_share_within_group"), "top_drug_code")


def demand_trend(annual: DataFrame, latest: Column) -> DataFrame:
    """Year-on-year growth and three-year coefficient of variation.

    Growth compares the latest year with exactly the year before (an earlier
    year never stands in); the variation is the sample standard deviation
    over the mean of the last three calendar years, and needs all three.
    """
    recent = annual.where(F.col("claim_year") >= latest - 2)
    y = F.col("claim_year")
    q = F.col("qty")
    agg = recent.groupBy("shortage_group_key").agg(
        F.max(F.when(y == latest, q)).alias("q0"),
        F.max(F.when(y == latest - 1, q)).alias("q1"),
        F.max(F.when(y == latest - 2, q)).alias("q2"),
        F.count_if(y == latest).alias("has0"),
    )
    q0, q1, q2 = F.col("q0"), F.col("q1"), F.col("q2")
    growth = F.when(q1.isNotNull() & (q1 != 0), (q0 - q1) / q1)
    mean = (q0 + q1 + q2) / 3.0
    var = ((q0 - mean) ** 2 + (q1 - mean) ** 2 + (q2 - mean) ** 2) / 2.0
    cv = F.when(q1.isNotNull() & q2.isNotNull() & (mean != 0), F.sqrt(var) / mean)
    return agg.where(F.col("has0") > 0).select(
        "shortage_group_key", growth.alias("claim_qty_yoy_growth"), cv.alias("claim_qty_3y_cv")
    )


def demand_features(claims: DataFrame, master: DataFrame) -> DataFrame:
    """All demand features per group claimed in the latest year."""
    return features_from_linked(linked_claims(claims, master))


def features_from_linked(linked: DataFrame) -> DataFrame:
    """:func:`demand_features` from claims already linked to groups."""
    latest = latest_year(linked)
    annual = annual_group_demand(linked)
    pct = demand_percentile(annual, latest)
    share = top_product_share(linked, latest).drop("top_drug_code")
    trend = demand_trend(annual, latest)
    return pct.join(share, "shortage_group_key").join(trend, "shortage_group_key").select(*DEMAND_COLUMNS)
