"""Product master: one row per reimbursed drug code, linked to its license.

Plan shape, and why it holds at scale:

* The current version of each drug code is an aggregate, ``max_by`` over an
  ordering struct, not a window: it is partially aggregated before the
  shuffle on ``drug_code``, so a code with very many versions never lands
  whole in one task.
* Licenses are reduced to one winner per five-digit key the same way. The
  key space has at most 100,000 values by construction, and the winners'
  payload is measured before the link: within a byte limit they are
  broadcast to the item side, so the largest table is never shuffled for
  the link; beyond it the link is a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.functions.text import number
from shortfall.sources.raw import require_columns

MASTER_COLUMNS = (
    "drug_code",
    "license_no",
    "product_name",
    "ingredient",
    "dosage_form",
    "strength",
    "atc_code",
    "manufacturer",
    "applicant",
    "country",
    "ingredient_normalized",
    "dosage_form_normalized",
    "strength_normalized",
    "shortage_group_key",
    "matched_license",
)

# What a product's current version, license and shortage group depend on.
GROUP_ITEM_COLUMNS = ("drug_code", "src_line", "valid_from", "valid_to", "composition", "dosage_form", "atc_code", "license_url")
GROUP_LICENSE_COLUMNS = ("license_number", "src_line", "main_ingredients", "dosage_form")

UNKNOWN = "UNKNOWN"


def col_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """The column if the frame has it, else a typed null."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def catalog_text(items: DataFrame) -> DataFrame:
    """Normalized ingredient (composition), dosage form and ATC code per item record."""
    return items.select(
        "src_line",
        T.catalog_text(col_or_null(items, "composition")).alias("composition_normalized"),
        T.catalog_text(col_or_null(items, "dosage_form")).alias("dosage_form_normalized"),
        T.catalog_text(col_or_null(items, "atc_code")).alias("atc_code_normalized"),
    )


def strength_forms(items: DataFrame, decimal_safe: bool = False) -> DataFrame:
    """Normalized strength of every item record, from its composition text."""
    fn = T.strength_text_decimal_safe if decimal_safe else T.strength_text
    return items.select("src_line", fn(col_or_null(items, "composition")).alias("strength_normalized"))


def supplier_labels(licenses: DataFrame) -> DataFrame:
    """License number, manufacturer and country labels, stripped and upper-cased."""
    country = T.supplier_label(col_or_null(licenses, "manufacturer_country"))
    return licenses.select(
        "src_line",
        T.supplier_label("license_number").alias("license_no"),
        T.supplier_label(col_or_null(licenses, "manufacturer_name")).alias("manufacturer"),
        country.alias("country"),
        T.is_domestic(country).alias("is_domestic"),
    )


def key_winners(licenses: DataFrame) -> DataFrame:
    """One row per non-null license key: the earliest license record (smallest
    ``src_line``) with that key, and how many records share the key.    """
    require_columns(licenses, ("license_number", "src_line"), "licenses")
    payload = F.struct(
        F.col("src_line").alias("license_src_line"),
        F.col("license_number").alias("license_no"),
        col_or_null(licenses, "chinese_name").alias("lic_chinese_name"),
        col_or_null(licenses, "main_ingredients").alias("lic_main_ingredients"),
        col_or_null(licenses, "dosage_form").alias("lic_dosage_form"),
        col_or_null(licenses, "manufacturer_name").alias("lic_manufacturer_name"),
        col_or_null(licenses, "applicant_name").alias("lic_applicant_name"),
        col_or_null(licenses, "manufacturer_country").alias("lic_country"),
        col_or_null(licenses, "expiry_date").alias("lic_expiry_date"),
    )
    return (
        licenses.select(T.license_key("license_number").alias("license_key"), "src_line", payload.alias("w"))
        .where(F.col("license_key").isNotNull())
        .groupBy("license_key")
        .agg(F.min_by("w", "src_line").alias("w"), F.count("*").alias("key_collisions"))
        .select("license_key", "key_collisions", "w.*")
    )


def license_keys(licenses: DataFrame) -> DataFrame:
    """Five-digit key of every license record, whether it represents its key,
    and how many records share the key."""
    winners = key_winners(licenses).select("license_key", "license_src_line", "key_collisions")
    keyed = licenses.select("src_line", F.col("license_number").alias("license_no"),
                            T.license_key("license_number").alias("license_key"))
    return keyed.join(winners, "license_key", "left").select(
        "src_line",
        "license_no",
        "license_key",
        F.coalesce(F.col("src_line") == F.col("license_src_line"), F.lit(False)).alias("is_key_winner"),
        "key_collisions",
    )


def item_license_keys(items: DataFrame) -> DataFrame:
    """The license id and five-digit key each item record's license URL names."""
    lic_id = T.url_lic_id(col_or_null(items, "license_url"))
    return items.select("src_line", "drug_code", lic_id.alias("lic_id")).withColumn(
        "license_key", T.license_key("lic_id")
    )


def _version_order(items: DataFrame) -> Column:
    """Ordering struct: greatest numeric end date, then start date (non-numbers
    last), then smallest ``src_line``. ROC dates compare as numbers."""
    vt = number(col_or_null(items, "valid_to"))
    vf = number(col_or_null(items, "valid_from"))
    return F.struct(
        vt.isNotNull().alias("has_to"),
        F.coalesce(vt, F.lit(0.0)).alias("to"),
        vf.isNotNull().alias("has_from"),
        F.coalesce(vf, F.lit(0.0)).alias("from"),
        (-F.col("src_line")).alias("neg_line"),
    )


ITEM_PAYLOAD = (
    "src_line",
    "valid_from",
    "valid_to",
    "chinese_name",
    "composition",
    "dosage_form",
    "atc_code",
    "plant_name",
    "vendor",
    "license_url",
)


def current_versions(items: DataFrame, keep_order: bool = False) -> DataFrame:
    """The chosen record of each drug code with the columns the master needs,
    and the number of records for the code (repeats included).

    With ``keep_order`` the ordering struct is kept as ``_ord``, so chosen
    versions of two batches can be merged later with the same ``max_by``.
    """
    require_columns(items, ("drug_code", "src_line"), "items")
    payload = F.struct(*[col_or_null(items, c).alias(c) for c in ITEM_PAYLOAD])
    order = _version_order(items)
    aggs = [F.max_by(payload, order).alias("v"), F.count("*").alias("versions")]
    if keep_order:
        aggs.append(F.max(order).alias("_ord"))
    out = items.groupBy("drug_code").agg(*aggs)
    return out.select("drug_code", "versions", "v.*", *(["_ord"] if keep_order else []))


def latest_item_versions(items: DataFrame) -> DataFrame:
    """The current version of each reimbursed drug code: its record, raw dates
    and how many versions the code has."""
    return current_versions(items).select("drug_code", "src_line", "valid_from", "valid_to", "versions")


def link_versions(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Join chosen item versions to the key winners on the URL's license key.

    Spark picks the join from the winners' actual size once they are computed.
    """
    cur = current.withColumn("license_key", T.license_key(T.url_lic_id("license_url")))
    return cur.join(winners.drop("key_collisions"), "license_key", "left")


def _linked_versions(items: DataFrame, licenses: DataFrame) -> DataFrame:
    return link_versions(current_versions(items), key_winners(licenses))


def item_license_link(items: DataFrame, licenses: DataFrame) -> DataFrame:
    """Each current item version linked to the license that represents its key.
    Null keys never match."""
    return _linked_versions(items, licenses).select(
        "drug_code",
        "license_key",
        "license_src_line",
        "license_no",
        F.col("license_no").isNotNull().alias("matched"),
    )


def group_key(ingredient_n: Column, form_n: Column, strength_n: Column, atc_n: Column) -> Column:
    """``ingredient|form|strength|ATC`` of normalized parts, ``UNKNOWN`` for nulls."""
    parts = [F.coalesce(p, F.lit(UNKNOWN)) for p in (ingredient_n, form_n, strength_n, atc_n)]
    return F.concat_ws("|", *parts)


def linked_master(items: DataFrame, licenses: DataFrame, decimal_safe_strength: bool = False) -> DataFrame:
    """The master with link details the feature builders need: the license key,
    the linked license record and its raw expiry date."""
    return master_from_links(_linked_versions(items, licenses), decimal_safe_strength)


def master_from_links(linked: DataFrame, decimal_safe_strength: bool = False) -> DataFrame:
    """Master fields from linked versions: first non-null of item and license
    values, normalized text and the shortage group key."""
    strength_fn = T.strength_text_decimal_safe if decimal_safe_strength else T.strength_text
    m = linked.select(
        "drug_code",
        "license_no",
        F.coalesce("chinese_name", "lic_chinese_name").alias("product_name"),
        F.coalesce("lic_main_ingredients", "composition").alias("ingredient"),
        F.coalesce("dosage_form", "lic_dosage_form").alias("dosage_form"),
        F.col("composition").alias("strength"),
        T.catalog_text("atc_code").alias("atc_code"),
        F.coalesce("lic_manufacturer_name", "plant_name").alias("manufacturer"),
        F.coalesce("lic_applicant_name", "vendor").alias("applicant"),
        F.col("lic_country").alias("country"),
        "license_key",
        "license_src_line",
        F.col("lic_expiry_date").alias("license_expiry_date"),
    )
    m = m.select(
        "*",
        T.catalog_text("ingredient").alias("ingredient_normalized"),
        T.catalog_text("dosage_form").alias("dosage_form_normalized"),
        strength_fn("strength").alias("strength_normalized"),
    )
    return m.select(
        "*",
        group_key(F.col("ingredient_normalized"), F.col("dosage_form_normalized"),
                  F.col("strength_normalized"), F.col("atc_code")).alias("shortage_group_key"),
        F.col("license_no").isNotNull().alias("matched_license"),
    )


def product_master(items: DataFrame, licenses: DataFrame, decimal_safe_strength: bool = False) -> DataFrame:
    """The 15-column product master, one row per drug code."""
    return linked_master(items, licenses, decimal_safe_strength).select(*MASTER_COLUMNS)


def master_match_audit(master: DataFrame) -> DataFrame:
    """Unmatched drug codes, each carrying the master row count and matched share.

    The two totals are one global aggregate, attached with a scalar subquery
    rather than a join.
    """
    totals = match_summary(master).select(F.struct("master_rows", "matched_share").alias("t")).scalar()
    return master.where(~F.col("matched_license")).select(
        "drug_code", totals.getField("master_rows").alias("master_rows"),
        totals.getField("matched_share").alias("matched_share"),
    )


def match_summary(master: DataFrame) -> DataFrame:
    """One row: master rows, matched rows and the matched share."""
    return master.agg(
        F.count("*").alias("master_rows"),
        F.count_if("matched_license").alias("matched_rows"),
    ).withColumn(
        "matched_share",
        F.coalesce(F.try_divide(F.col("matched_rows").cast("double"), F.col("master_rows")), F.lit(0.0)),
    )


def license_key_collisions(licenses: DataFrame, master: DataFrame) -> DataFrame:
    """Keys shared by several license records, the winner items link to, and
    how many master codes link to that winner."""
    winners = key_winners(licenses).where(F.col("key_collisions") >= 2).select(
        "license_key", F.col("key_collisions").alias("licenses"), F.col("license_no").alias("winner_license_no")
    )
    linked = (
        master.where(F.col("license_no").isNotNull())
        .groupBy(F.col("license_no").alias("winner_license_no"))
        .agg(F.count("*").alias("linked_codes"))
    )
    return winners.join(linked, "winner_license_no", "left").select(
        "license_key", "licenses", "winner_license_no", F.coalesce("linked_codes", F.lit(0)).cast("bigint").alias("linked_codes")
    )
