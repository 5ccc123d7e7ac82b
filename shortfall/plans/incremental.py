"""Keep the product master current as new item and license records arrive.

The master is a pure function of two small states:

* the chosen version of each drug code (an arg-max over an ordering that
  merges associatively: the best of old and new is the best of all), and
* the winning license of each five-digit key (an arg-min on ``src_line``).

All three are tables in buckets. A batch merges its records into the buckets
of both states that they fall into, and builds anew only the master's buckets
that may change: those with new item records, and those with codes linked to a
key that received new license records. All other files stay as they are. A
batch becomes visible with its manifest, and a restart resumes after the last
one committed, so no batch is applied twice or lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.operators import master as M
from shortfall.sources.buckets import BucketedTables


def _merge_versions(prev: DataFrame | None, new_items: DataFrame) -> DataFrame:
    cur = M.current_versions(new_items, keep_order=True)
    if prev is None:
        return cur
    both = prev.select(*cur.columns).unionByName(cur)
    payload = F.struct(*[c for c in M.ITEM_PAYLOAD])
    return (
        both.groupBy("drug_code")
        .agg(F.max_by(payload, "_ord").alias("v"), F.sum("versions").alias("versions"), F.max("_ord").alias("_ord"))
        .select("drug_code", "versions", "v.*", "_ord")
    )


def _merge_winners(prev: DataFrame | None, new_licenses: DataFrame) -> DataFrame:
    w = M.key_winners(new_licenses)
    if prev is None:
        return w
    both = prev.select(*w.columns).unionByName(w)
    payload = F.struct(*[c for c in w.columns if c not in ("license_key", "key_collisions")])
    return (
        both.groupBy("license_key")
        .agg(F.min_by(payload, "license_src_line").alias("w"), F.sum("key_collisions").alias("key_collisions"))
        .select("license_key", "key_collisions", "w.*")
    )


def apply_batch(state: BucketedTables, n: int, new_items: DataFrame, new_licenses: DataFrame) -> None:
    """Merge one batch into the state and commit it as batch ``n``."""
    spark = state.spark
    codes = new_items.select("drug_code")
    keys = new_licenses.select(T.license_key("license_number").alias("license_key")).where("license_key is not null").distinct()
    by_item, by_key = state.touched(codes), state.touched(keys)
    if by_item:
        state.write("versions", _merge_versions(state.read("versions", by_item), new_items), "drug_code")
    if by_key:
        state.write("winners", _merge_winners(state.read("winners", by_key), new_licenses), "license_key")
    master = state.read("master")
    linked = state.touched(master.join(keys, "license_key", "left_semi").select("drug_code")) if master is not None and by_key else []
    changed = sorted({*by_item, *linked})
    versions, winners = state.read("versions", changed), state.read("winners")
    if winners is None:
        winners = M.key_winners(spark.createDataFrame([], new_licenses.schema))
    if versions is not None:
        state.write("master", M.master_from_links(M.link_versions(versions.drop("_ord"), winners)), "drug_code")
    state.commit(n)


def upsert_master(spark: SparkSession, state_dir: str, batches: Sequence[tuple[DataFrame, DataFrame]], buckets: int = 64) -> DataFrame:
    """Apply ``(items, licenses)`` batches in order, resuming after the last
    committed one, and return the current master (15 columns). ``buckets`` holds
    for a new state; with more of them a batch rewrites less."""
    state = BucketedTables(spark, state_dir, buckets)
    for n, (items, licenses) in enumerate(batches):
        if state.last is None or n > state.last:
            apply_batch(state, n, items, licenses)
    master = state.read("master")
    if master is None:
        raise ValueError("no item records to build a master from")
    return master.select(*M.MASTER_COLUMNS)
