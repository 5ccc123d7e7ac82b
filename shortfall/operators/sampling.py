"""Small samples of the raw sources that still join.

A sample prefers rows that link to the other sources: claims and items of
codes both tables share, licenses that item links name, recalls of the
sampled licenses. Picking "preferred first, then earliest" is one
``orderBy(...).limit(n)``, which Spark runs as a per-partition top-n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions import text as T

SAMPLE_ROWS = 25


def stripped_codes(df: DataFrame) -> DataFrame:
    return df.select(T.blank_to_null("drug_code").alias("drug_code")).where(F.col("drug_code").isNotNull()).distinct()


def shared_codes(claims: DataFrame, items: DataFrame) -> DataFrame:
    """Every stripped non-blank drug code present in both tables."""
    return stripped_codes(claims).intersect(stripped_codes(items))


def shared_item_claim_codes(claims: DataFrame, items: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """The ``n`` smallest shared codes, in text order."""
    return shared_codes(claims, items).orderBy("drug_code").limit(n)


def rows_with_selected_keys(claims: DataFrame, items: DataFrame, codes: DataFrame) -> DataFrame:
    """Claims and item rows whose stripped code is one of ``codes``."""
    # `codes` is a capped sample (n rows), so broadcasting it is bounded.
    sel = F.broadcast(codes.select("drug_code"))
    parts = []
    for name, df in (("benefit_claims", claims), ("benefit_items", items)):
        parts.append(
            df.select(F.lit(name).alias("source"), "src_line", T.blank_to_null("drug_code").alias("drug_code")).join(
                sel, "drug_code", "left_semi"
            )
        )
    return parts[0].unionByName(parts[1]).select("source", "src_line", "drug_code")


def preferred_first(df: DataFrame, preferred: DataFrame, key: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``n`` rows: those whose ``key`` is in ``preferred`` first, each
    part by smallest ``src_line``. All columns kept, plus ``preferred``."""
    pref = preferred.select(F.col(key).alias("_pk")).distinct().withColumn("_p", F.lit(True))
    flagged = df.join(pref, df[key] == pref["_pk"], "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col("_p"), F.lit(False)).alias("preferred")
    )
    return flagged.orderBy(F.desc("preferred"), "src_line").limit(n)


def preferred_first_sample(items: DataFrame, claims: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``n`` item rows, preferring those whose stripped code is among
    the shared claim codes."""
    codes = shared_item_claim_codes(claims, items, n)
    keyed = items.withColumn("_code", T.blank_to_null("drug_code"))
    sample = preferred_first(keyed, codes.withColumnRenamed("drug_code", "_code"), "_code", n)
    return sample.drop("_code")


def linked_samples(items: DataFrame, claims: DataFrame, licenses: DataFrame, recalls: DataFrame,
                   n: int = SAMPLE_ROWS) -> DataFrame:
    """Four samples that still join, as ``(sample, src_line, preferred)``:
    items and claims preferring the shared codes, licenses preferring those
    the sampled items' links name, recalls preferring the sampled licenses."""
    from shortfall.operators import profiling as PR

    codes = shared_item_claim_codes(claims, items, n).withColumnRenamed("drug_code", "_code")
    item_s = preferred_first(items.withColumn("_code", T.blank_to_null("drug_code")), codes, "_code", n)
    claim_s = preferred_first(claims.withColumn("_code", T.blank_to_null("drug_code")), codes, "_code", n)

    link_cols = [c for c in ("license_url",) if c in items.columns]
    ids = PR.harvest_license_ids(item_s, link_cols)
    found = PR.rows_mentioning_ids(licenses, ids, PR.variant_lengths(ids))
    lic_s = _preferred_by_line(licenses, found, n)

    lic_keys = lic_s.select(T.license_key("license_number").alias("_key")).where(F.col("_key").isNotNull())
    rk = recalls.select("src_line", F.explode(T.license_key_list("license_numbers")).alias("_key"))
    hit = rk.join(lic_keys.distinct(), "_key", "left_semi").select("src_line").distinct()
    rec_s = _preferred_by_line(recalls, hit, n)

    parts = [
        item_s.select(F.lit("benefit_items").alias("sample"), "src_line", "preferred"),
        claim_s.select(F.lit("benefit_claims").alias("sample"), "src_line", "preferred"),
        lic_s.select(F.lit("drug_licenses").alias("sample"), "src_line", "preferred"),
        rec_s.select(F.lit("drug_recalls").alias("sample"), "src_line", "preferred"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _preferred_by_line(df: DataFrame, preferred_lines: DataFrame, n: int) -> DataFrame:
    pref = preferred_lines.select(F.col("src_line").alias("_pl")).distinct()
    return preferred_first(df.withColumn("_pl", F.col("src_line")), pref, "_pl", n).drop("_pl")
