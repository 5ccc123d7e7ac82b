"""Reimbursement listings at points in time: which codes are listed, and at what price.

A code's records may overlap. Each day is answered by one of them, so a lookup
for several days is one grouped aggregate with a conditional ``max_by`` per day.
No record is joined with a calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.dates import first_roc_day, last_roc_day, roc_day
from shortfall.functions.text import number
from shortfall.operators.demand import quantity
from shortfall.sources.raw import require_columns


def prices_at(items: DataFrame, days: dict[str, str | _dt.date]) -> DataFrame:
    """``drug_code`` and, for each named day, ``listed_<name>`` and ``price_<name>``.

    A code is listed if a record is valid on the day, both bounds included; a
    record with a missing or unreadable bound never is. Of several, the one with
    the latest start gives the price, then the one that comes first in the file.
    """
    require_columns(items, ("drug_code", "src_line", "valid_from", "valid_to", "price"), "items")
    start, end = number("valid_from"), number("valid_to")
    order = F.struct(start, -F.col("src_line"))
    out = []
    for name, day in days.items():
        valid = F.coalesce((start <= roc_day(day)) & (end >= roc_day(day)), F.lit(False))
        # the chosen record gives the price, also if that is unreadable
        out += [
            F.bool_or(valid).alias(f"listed_{name}"),
            F.max_by(F.struct(number("price").alias("p")), F.when(valid, order)).getField("p").alias(f"price_{name}"),
        ]
    return items.groupBy("drug_code").agg(*out)


def price_changes(items: DataFrame, groups: DataFrame, before: str | _dt.date, now: str | _dt.date) -> DataFrame:
    """Exits, entries and price moves per shortage group between two days.

    ``groups`` has ``drug_code, shortage_group_key``. Prices are compared for codes
    listed on both days with readable prices; the mean change leaves out codes that
    cost nothing before.
    """
    prices = prices_at(items, {"before": before, "now": now})
    was, now_listed = F.col("listed_before"), F.col("listed_now")
    old, new = (F.when(was & now_listed, F.col(c)) for c in ("price_before", "price_now"))
    return groups.join(prices, "drug_code").groupBy("shortage_group_key").agg(
        F.count_if(was).alias("listed_before"),
        F.count_if(now_listed).alias("listed_now"),
        F.count_if(was & ~now_listed).alias("exited_codes"),
        F.count_if(~was & now_listed).alias("entered_codes"),
        F.count_if(new < old).alias("price_cuts"),
        F.avg(F.when(old > 0, (new - old) / old)).alias("mean_price_change"),
    )


def listed_periods(items: DataFrame) -> DataFrame:
    """``drug_code, src_line, valid_from, start, end, price`` for every record; ``start`` and
    ``end`` are dates, ``valid_from`` is the number as given.

    A record holds a day only if ``start <= end``, which is false or null for the
    others. They are best left out after an aggregation: Spark moves an earlier filter
    to the scan and works out both dates there once more.
    """
    require_columns(items, ("drug_code", "src_line", "valid_from", "valid_to", "price"), "items")
    start, end = first_roc_day(number("valid_from")), last_roc_day(number("valid_to"))
    return items.select("drug_code", "src_line", number("valid_from").alias("valid_from"), start.alias("start"), end.alias("end"), number("price").alias("price"))


def listed_in_years(items: DataFrame, first: Column, last: Column) -> DataFrame:
    """Without the records that hold no day of the ROC years ``first`` to ``last``."""
    return items.where((number("valid_to") >= first * F.lit(10_000.0)) & (number("valid_from") < (last + F.lit(1.0)) * F.lit(10_000.0)))


def unbroken_periods(items: DataFrame) -> DataFrame:
    """``drug_code, start, end`` of each run of days on which a code is listed without a break.

    Of a code's periods that start on one day only the longest is kept before they
    are put in order, so a code has at most one row per calendar day there.
    """
    periods = listed_periods(items).groupBy("drug_code", "start").agg(F.max("end").alias("end")).where("start <= end")
    code = Window.partitionBy("drug_code").orderBy("start")
    reached = F.max("end").over(code.rowsBetween(Window.unboundedPreceding, -1))
    last = F.max("end").over(code.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = periods.select("drug_code", "start", reached.alias("reached"), last.alias("last")).where("reached is null or start > date_add(reached, 1)")
    # a run ends on the day that had been reached when the next one begins
    return first.select("drug_code", "start", F.coalesce(F.lead("reached").over(code), "last").alias("end"))


def unlisted_gaps(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Runs of days on which no code of a group is listed, though some were before and after.

    Codes bring one row per unbroken run of listed days, which are far fewer than
    their records. Of the runs that start on one day only the longest matters, so a
    group has at most one row per calendar day, however many products it holds.
    """
    periods = groups.join(unbroken_periods(items), "drug_code").groupBy("shortage_group_key", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("shortage_group_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = periods.withColumn("gap_start", F.date_add(F.max("end").over(before), 1)).where("start > gap_start")
    return gaps.select(
        "shortage_group_key", "gap_start", F.date_sub("start", 1).alias("gap_end"), F.datediff("start", "gap_start").cast("long").alias("days")
    )


def price_stretches(items: DataFrame) -> DataFrame:
    """``drug_code, stretches``: for each code, the runs of days with one price (``from_day, next_day, price``).

    A code's days are cut where any of its records begins or ends; within such a
    stretch one record gives the price, as in :func:`prices_at`. Equal periods are
    merged first, so repeated records add nothing.
    """
    record = F.struct("valid_from", (-F.col("src_line")).alias("line"), "price")
    merged = listed_periods(items).groupBy("drug_code", "start", "end").agg(F.max(record).alias("r"))
    period = F.struct("r.valid_from", "r.line", "start", "end", "r.price")
    codes = merged.groupBy("drug_code").agg(F.filter(F.collect_list(period), lambda p: p.start <= p.end).alias("periods"))
    edges = F.array_sort(F.array_distinct(F.flatten(F.transform("periods", lambda p: F.array(p.start, F.date_add(p.end, 1))))))

    def stretch(day: Column, i: Column) -> Column:
        held = F.filter("periods", lambda p: (p.start <= day) & (p.end >= day))
        return F.struct(day.alias("from_day"), F.try_element_at("edges", i + 2).alias("next_day"), F.array_max(held).price.alias("price"))

    stretches = F.filter(F.transform("edges", stretch), lambda s: s.price.isNotNull())
    return codes.withColumn("edges", edges).select("drug_code", stretches.alias("stretches"))


def yearly_price(claim_year: Column) -> Column:
    """The mean of a code's daily prices over the days of a claim year on which it has one, from its ``stretches``; else null."""
    year = F.least(F.greatest(claim_year, F.lit(-1910)), F.lit(8000)) + 1911  # no listing comes near these bounds
    first, after = F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year + 1, F.lit(1), F.lit(1))
    within = F.filter("stretches", lambda s: (s.from_day < after) & (s.next_day > first))
    days = lambda s: F.datediff(F.least(s.next_day, after), F.greatest(s.from_day, first))
    paid = F.aggregate(within, F.lit(0.0), lambda total, s: total + s.price * days(s))
    return F.try_divide(paid, F.aggregate(within, F.lit(0), lambda total, s: total + days(s)))


def annual_spend(items: DataFrame, linked_claims: DataFrame) -> DataFrame:
    """Claimed quantity, what it cost at the year's mean prices, and the quantity without a price, per group and claim year.

    Claims meet one row per code, and prices are worked out for claimed years only.
    """
    priced = linked_claims.join(price_stretches(items), "drug_code", "left").withColumn("price", yearly_price(F.col("claim_year")))
    qty = quantity()
    return priced.groupBy("shortage_group_key", "claim_year").agg(
        quantity(F.sum("qty"), F.sum("qty_large")).alias("claim_qty"),
        F.sum(F.coalesce(qty * F.col("price"), F.lit(0.0))).alias("spend"),
        F.sum(F.when(F.col("price").isNull(), qty).otherwise(0.0)).alias("unpriced_qty"),
    )
