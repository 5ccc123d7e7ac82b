"""What each text filter removes, in every order in which the filters may run.

A filter's yield depends on the filters before it: what two of them reject is
booked to the first. Documents that fail the same filters behave alike in every
order, so they are counted into cells first, at most 32 for each part of the
corpus. Each cell is then folded along all 120 orders; the cells' steps are
added up place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(text: Column) -> Column:
    """Letters of the filters that a text fails by itself: A too few words, B too
    few different ones, C too many capitals, D symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n = F.size(words)
    letter = lambda name, test: F.when(test, name).otherwise("")
    return F.concat(
        letter("A", n < 50),
        letter("B", 100 * F.size(F.array_distinct(words)) < 65 * n),
        letter("C", 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text)),
        letter("D", text.rlike("[#$%&*|]")),
    )


def failure_cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """``part, fails, n, good, toxic``: documents by the filters that they fail.

    E fails for a text that a smaller ``doc_id`` has too. Texts are compared by
    their SHA-256, and a text that very many documents share is counted before it
    is shuffled.
    """
    judged = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    cell = ["digest", "part", "fails", "good", "toxic"]
    rows = facts.join(judged, "doc_id", "left").select("doc_id", "digest", "part", "fails", flag("good"), flag("toxic")).groupBy("doc_id", *cell).count()
    named = F.col("doc_id").isNotNull()
    alike = rows.groupBy(*cell, named.alias("named")).agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("least"))
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("named"), F.when(F.col("least.doc_id") == first, F.col("least.count")).otherwise(0)).otherwise(F.col("n"))
    both = alike.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct("fails", F.col("originals").alias("n")),
            F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
        )).alias("cell"),
    )
    total = lambda test: F.sum(F.when(test, F.col("cell.n")).otherwise(0))
    return both.groupBy("part", "cell.fails").agg(F.sum("cell.n").alias("n"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))


def _steps(cell: Column) -> Column:
    """The cell's weight at each of the 600 steps: five for each order, orders as in ``ORDERS``."""
    zero = F.lit(0).cast("long")

    def step(state: Column, letter: Column) -> Column:
        hit, gone = F.contains(cell.fails, letter), state.gone
        here, when = hit & ~gone, lambda test, n: F.when(test, n).otherwise(zero)
        counts = (when(~hit & ~gone, cell.n), when(here, cell.n), when(hit & gone, cell.n), when(cell.fails == letter, cell.n), when(here, cell.good), when(here, cell.toxic))
        return F.struct((gone | hit).alias("gone"), F.array_append(state.steps, F.struct(*(c.alias(k) for k, c in zip(COUNTS, counts)))).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{','.join(f'{k}:bigint' for k in COUNTS)}>>").alias("steps"))
    fold = lambda order: F.aggregate(F.split(order, ""), start, step, lambda state: state.steps)
    return F.flatten(F.transform(F.array(*map(F.lit, ORDERS)), fold))


def filter_orders(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Outcome of every step of every order of the five filters, for each part of the corpus.

    ``docs`` has ``doc_id``, ``text`` and the column that ``part`` names, ``labels``
    has ``doc_id, quality, toxic``. Each part gives 600 rows with the documents
    that the step keeps and removes, those it would remove that were gone before
    (``redundant``), those that no other filter removes (``unique_fails``), and
    the good and the toxic ones among the removed. ``shapley`` is what its filter
    removes in all orders together; divided by 120 it is the filter's fair share.

    A null text is an empty one, and a null part the part ``""``. A row without an
    id repeats no other's text. Repeated rows all count, and neither is the other's
    copy. A document with several labels is good, or toxic, if any says so.
    Without documents there are no rows.
    """
    cells = failure_cells(docs, labels, part).groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    add = lambda a, b: F.struct(*((a[k] + b[k]).alias(k) for k in COUNTS))
    nothing = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(k) for k in COUNTS)), 5 * len(ORDERS))
    summed = cells.select("part", F.aggregate("cells", nothing, lambda total, cell: F.zip_with(total, _steps(cell), add)).alias("steps"))
    rows = summed.select("part", F.posexplode("steps").alias("at", "s"))
    order = F.element_at(F.array(*map(F.lit, ORDERS)), (F.col("at") / 5).cast("int") + 1)
    step = (F.col("at") % 5 + 1).cast("int")
    return (
        rows.select("part", order.alias("filter_order"), step.alias("step"), "s.*")
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))))
    )


def document_filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The filter audit of all documents, by source."""
    return filter_orders(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
