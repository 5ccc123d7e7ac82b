"""Clusters of possible substitutes: products linked through a shared
license or a shared manufacturer, transitively.

This is connected components on the bipartite graph product - entity
(entities are licenses and manufacturers), found by min-label propagation:
each entity takes the smallest label of its products, each product the
smallest label of its entities, until nothing changes. Every step is two
grouped aggregations, so a manufacturer with a third of all products is
reduced map-side and never emits product pairs. Each round's labels are
written as a table in the shared checkpoint folder, which keeps the plan
short and lets a lost executor recompute one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.session import stage_table


def product_links(master: DataFrame) -> DataFrame:
    """``(drug_code, entity)`` edges: the product's license and manufacturer."""
    lic = master.select("drug_code", F.concat(F.lit("L:"), T.supplier_label("license_no")).alias("entity"))
    mfr = master.select("drug_code", F.concat(F.lit("M:"), T.supplier_label("manufacturer")).alias("entity"))
    return lic.unionByName(mfr).where(F.col("entity").isNotNull()).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(drug_code, cluster_id)``: the smallest drug code of each component.

    Each round moves labels one hop across the graph (product to entity to
    product) and then jumps pointers: a product takes its label's own label,
    which is also in its component and never larger. The jump lets labels
    travel along long chains in about logarithmically many rounds instead
    of one round per hop.
    """
    labels = stage_table(nodes.select("drug_code", F.col("drug_code").alias("label")), "cluster_labels")
    edges = stage_table(edges, "cluster_edges")
    while True:
        ent = edges.join(labels, "drug_code").groupBy("entity").agg(F.min("label").alias("elabel"))
        cand = edges.join(ent, "entity").groupBy("drug_code").agg(F.min("elabel").alias("cand"))
        hop = labels.join(cand, "drug_code", "left").select(
            "drug_code", F.least("label", F.coalesce("cand", "label")).alias("hop"), F.col("label").alias("old")
        )
        parent = hop.select(F.col("drug_code").alias("hop"), F.col("hop").alias("jump"))
        new = stage_table(
            hop.join(parent, "hop", "left").select(
                "drug_code", F.least("hop", F.coalesce("jump", "hop")).alias("label"), "old"
            ),
            "cluster_labels",
        )
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return new.select("drug_code", F.col("label").alias("cluster_id"))
        labels = new.select("drug_code", "label")


def substitute_clusters(master: DataFrame) -> DataFrame:
    """Each product's cluster (named by its smallest drug code) and the
    cluster's size and number of shortage groups."""
    labels = connected_labels(master.select("drug_code").distinct(), product_links(master))
    sized = labels.join(master.select("drug_code", "shortage_group_key"), "drug_code")
    stats = sized.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.count_distinct("shortage_group_key").alias("cluster_groups")
    )
    return sized.join(stats, "cluster_id").select("drug_code", "cluster_id", "cluster_size", "cluster_groups",
                                                   "shortage_group_key")
