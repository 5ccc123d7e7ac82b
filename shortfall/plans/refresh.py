"""The scheduled refresh: master, three feature tables and scores, each
written as its own table, rerunnable after a stop at any point.

Every stage reads its inputs back from the tables the previous stage wrote,
which cuts the lineage (a lost executor recomputes from the last written
table, not from the raw sources) and lets the master feed its four
consumers without being rebuilt. Each run adds a version of every table; one
whose write did not commit is never read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.config import DEFAULT_AS_OF, ScoringConfig
from shortfall.operators import demand as D
from shortfall.operators import master as M
from shortfall.operators import recalls as R
from shortfall.operators import scoring as S
from shortfall.operators import supply as P
from shortfall.plans.pipeline import Sources
from shortfall.sources.tables import is_complete, read_table, write_table

TABLES = ("master", "supply", "demand", "recall", "scores")


def table_path(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{name}"


def write_master(src: Sources, out_root: str) -> DataFrame:
    """Write the linked master (the 15 master columns plus the license key,
    linked license record and its expiry date) and return it as read back."""
    spark = src.items.sparkSession
    path = table_path(out_root, "master")
    write_table(M.linked_master(src.items, src.licenses), path, sort_by=["drug_code"])
    return read_table(spark, path)


def write_supply(lmaster: DataFrame, out_root: str, as_of) -> DataFrame:
    path = table_path(out_root, "supply")
    write_table(P.supply_features(lmaster, as_of), path, P.SUPPLY_COLUMNS, ["shortage_group_key"])
    return read_table(lmaster.sparkSession, path)


def write_demand(claims: DataFrame, master: DataFrame, out_root: str) -> DataFrame:
    path = table_path(out_root, "demand")
    write_table(D.demand_features(claims, master), path, D.DEMAND_COLUMNS, ["shortage_group_key"])
    return read_table(master.sparkSession, path)


def write_recall(recalls: DataFrame, master: DataFrame, out_root: str, as_of) -> DataFrame:
    path = table_path(out_root, "recall")
    write_table(R.recall_features(recalls, master, as_of), path, R.RECALL_COLUMNS, ["shortage_group_key"])
    return read_table(master.sparkSession, path)


def write_scores(master: DataFrame, supply, demand, recall, out_root: str, cfg: ScoringConfig) -> DataFrame:
    path = table_path(out_root, "scores")
    write_table(S.risk_scores(master, supply, demand, recall, cfg), path, S.SCORE_COLUMNS, ["shortage_group_key"])
    return read_table(master.sparkSession, path)


def write_features(src: Sources, out_root: str, as_of: str | _dt.date = DEFAULT_AS_OF) -> None:
    """Write the master and the three feature tables."""
    lmaster = write_master(src, out_root)
    master = lmaster.select(*M.MASTER_COLUMNS)
    write_supply(lmaster, out_root, as_of)
    write_demand(src.claims, master, out_root)
    write_recall(src.recalls, master, out_root, as_of)


def score_tables(spark: SparkSession, out_root: str, cfg: ScoringConfig | None = None) -> DataFrame:
    """Score the master's groups from the feature tables that exist, and write the scores.

    A feature table that is absent or incomplete makes its component
    unavailable; the weights of the others then carry the total.
    """
    path = lambda name: table_path(out_root, name)
    supply, demand, recall = (
        read_table(spark, path(name)) if is_complete(spark, path(name)) else None for name in ("supply", "demand", "recall")
    )
    return write_scores(read_table(spark, path("master")), supply, demand, recall, out_root, cfg or ScoringConfig())


def refresh(src: Sources, out_root: str, as_of: str | _dt.date = DEFAULT_AS_OF,
            cfg: ScoringConfig | None = None) -> DataFrame:
    """Run every stage, writing each table, and report the rows written.

    The report is read from the written tables themselves, so it states what
    a reader of those tables will see.
    """
    spark = src.items.sparkSession
    write_features(src, out_root, as_of)
    score_tables(spark, out_root, cfg)
    parts = [read_table(spark, table_path(out_root, n)).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def master_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Row count and matched share of the written master."""
    return M.match_summary(read_table(spark, table_path(out_root, "master")))
