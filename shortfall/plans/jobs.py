"""Runnable jobs: each takes a session and the folder holding the raw
source tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or the command line calls. Jobs that
feed others (the master, the feature tables, the scores, quarantined records)
write a new version of the table of that name in the sources' work folder and
return it as read back; results of earlier runs stay readable. The rest return a plan that runs as the caller acts on it, though
stages with several consumers are written while it is built.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.config import DEFAULT_AS_OF
from shortfall.functions import text as T
from shortfall.operators import clusters as C
from shortfall.operators import demand as D
from shortfall.operators import explore as X
from shortfall.operators import history as H
from shortfall.operators import listings as L
from shortfall.operators import master as M
from shortfall.operators import profiling as PR
from shortfall.operators import recalls as R
from shortfall.operators import sampling as SA
from shortfall.operators import scenarios as SC
from shortfall.operators import scoring as S
from shortfall.operators import supply as P
from shortfall.plans import refresh as RF
from shortfall.plans.pipeline import Pipeline, Sources
from shortfall.session import stage_table, work_dir
from shortfall.sources import csvio as CSV
from shortfall.sources import extracts as EX
from shortfall.sources import landing as LA
from shortfall.sources.raw import CLAIMS, EXTRACTS, ITEMS, LICENSES, RECALLS, SIGNALS, read_source
from shortfall.sources.tables import read_optional_table, read_table, write_table

DEMAND_SCHEMA = (
    "shortage_group_key string, total_claim_qty_latest_year double, demand_rank_percentile double, "
    "demand_share_within_group double, claim_qty_yoy_growth double, claim_qty_3y_cv double"
)


log = logging.getLogger(__name__)


def tables_dir(spark: SparkSession, source_dir: str) -> str:
    """Where the jobs keep the tables that they derive from these sources."""
    return work_dir(spark, source_dir, "tables")


def _saved(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    path = RF.table_path(tables_dir(spark, source_dir), name)
    write_table(df, path)
    return read_table(spark, path)


def _p(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> Pipeline:
    return Pipeline.load(spark, source_dir, as_of=as_of)


# Cleansing and keys

def catalog_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.catalog_text(read_source(spark, source_dir, ITEMS))


def strength_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.strength_forms(read_source(spark, source_dir, ITEMS))


def supplier_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.supplier_labels(read_source(spark, source_dir, LICENSES))


def license_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.license_keys(read_source(spark, source_dir, LICENSES))


def item_license_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.item_license_keys(read_source(spark, source_dir, ITEMS))


def latest_item_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.latest_item_versions(read_source(spark, source_dir, ITEMS))


def item_license_link(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.load(spark, source_dir)
    return M.item_license_link(s.items, s.licenses)


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the master table; its row count and matched share are logged."""
    src = Sources(read_source(spark, source_dir, ITEMS), read_source(spark, source_dir, LICENSES), None, None)
    out = tables_dir(spark, source_dir)
    master = RF.write_master(src, out)
    log.info("product master: %s", RF.master_summary(spark, out).first().asDict())
    return master.select(*M.MASTER_COLUMNS)


def master_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.master_match_audit(_p(spark, source_dir).master)


def license_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return M.license_key_collisions(p.src.licenses, p.master)


# Supply

def license_activity(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _p(spark, source_dir, as_of).license_activity.drop("license_no", "license_src_line")


def license_cancellation_exposure(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per group, the linked licenses that are cancelled, and how many of the
    licenses the supply features count as active are among them."""
    p = _p(spark, source_dir, as_of)
    return P.cancellation_exposure(p.license_activity, p.src.licenses, p.as_of)


def group_license_counts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return P.group_license_counts(_p(spark, source_dir, as_of).license_activity)


def supplier_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.supplier_concentration(_p(spark, source_dir).master)


def import_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.import_dependence(_p(spark, source_dir).master)


def supply_features(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the supply feature table."""
    return _saved(spark, source_dir, "supply", _p(spark, source_dir, as_of).supply)


def manufacturer_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return X.manufacturer_exposure(p.master, P.supplier_concentration(p.master))


# Demand

def claims_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.claims_clean(read_source(spark, source_dir, CLAIMS))


def annual_group_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.annual_group_demand_table(_p(spark, source_dir).linked_claims)


def claim_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.claim_year_coverage(_p(spark, source_dir).linked_claims)


def demand_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return D.demand_percentile(p.annual, p.latest_year)


def approx_demand_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return D.approx_demand_percentile(p.annual, p.latest_year)


def top_product_share(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return D.top_product_share(p.linked_claims, p.latest_year)


def demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return D.demand_trend(p.annual, p.latest_year)


def demand_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the demand feature table."""
    return _saved(spark, source_dir, "demand", _p(spark, source_dir).demand)


# Recalls

def recall_events_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed recall events; lines whose date does not parse also go to the table ``quarantined_recalls``."""
    recalls = read_source(spark, source_dir, RECALLS)
    _saved(spark, source_dir, "quarantined_recalls", R.quarantined_recalls(recalls))
    return R.recall_events_clean(recalls)


def recall_license_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.recall_license_keys(read_source(spark, source_dir, RECALLS))


def recall_match_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.recall_match_names(read_source(spark, source_dir, RECALLS))


def recall_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return R.recall_matches(p.src.recalls, p.master)


def recall_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return R.recall_match_coverage(p.src.recalls, p.master)


def trailing_recall_counts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    p = _p(spark, source_dir, as_of)
    return R.trailing_recall_counts(p.matched_recalls, p.as_of)


def recall_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.recall_history(_p(spark, source_dir).matched_recalls)


def recall_features(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the recall feature table."""
    return _saved(spark, source_dir, "recall", _p(spark, source_dir, as_of).recall)


def recall_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return R.recall_monthly_trend(p.src.recalls, p.master)


# Scores

def component_scores(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _p(spark, source_dir, as_of).components.select(
        "shortage_group_key", "supply_score", "demand_score", "recall_score",
        "supply_available", "demand_available", "recall_available",
    )


def weighted_total_scores(spark: SparkSession, source_dir: str, weights: dict | None = None) -> DataFrame:
    comps = _p(spark, source_dir).components
    total = S.weighted_total(weights if weights is not None else S.ScoringConfig().weights)
    return comps.select("shortage_group_key", total.alias("total_risk_score")).withColumn(
        "risk_level", S.risk_level(F.col("total_risk_score"))
    )


def risk_scores(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the master and the feature tables, then the scores made from them."""
    RF.write_features(Sources.load(spark, source_dir), tables_dir(spark, source_dir), as_of)
    return score_written_features(spark, source_dir)


def score_written_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write scores from the master and the feature tables that earlier jobs
    left; a missing feature table makes its component unavailable."""
    return RF.score_tables(spark, tables_dir(spark, source_dir))


def risk_explanations(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _p(spark, source_dir, as_of).scores.select("shortage_group_key", "risk_explanation")


def top_risk_groups(spark: SparkSession, source_dir: str, k: int = X.TOP_K) -> DataFrame:
    return X.top_risk_groups(_p(spark, source_dir).scores, k).select(
        "rank_no", "shortage_group_key", "total_risk_score", "risk_level",
        "supply_score", "demand_score", "recall_score", "risk_explanation",
    )


def score_breakdown(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return X.score_breakdown(_p(spark, source_dir, as_of).top)


def explanation_lookup(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return X.explanation_lookup(_p(spark, source_dir, as_of).top)


def filter_scores(spark: SparkSession, source_dir: str, levels=("High", "Medium"), ingredient: str = "PARVACETOL",
                  atc_code: str = X.ALL, manufacturer: str = X.ALL) -> DataFrame:
    """Scores of the chosen levels whose group attributes equal the chosen
    values (``All`` switches a filter off); the defaults are a worked example."""
    scored = _p(spark, source_dir).scored_with_attributes
    return X.filter_scores(scored, levels, ingredient=ingredient, atc_code=atc_code, manufacturer=manufacturer).select(
        "shortage_group_key", "risk_level", "total_risk_score", "ingredient_normalized", "atc_code", "manufacturer"
    )


def filter_facets(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return X.filter_facets(_p(spark, source_dir, as_of).scored_with_attributes)


def score_kpis(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return X.score_kpis(_p(spark, source_dir, as_of).scores)


def ingredient_risk_rollup(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    p = _p(spark, source_dir, as_of)
    return X.ingredient_risk_rollup(p.scores, p.master)


def score_change_between_dates(spark: SparkSession, source_dir: str, before: str = "2025-06-30",
                               after: str = DEFAULT_AS_OF) -> DataFrame:
    """How each group's total moves between two as-of dates (supply and recall
    features move with the date; demand does not)."""
    p = _p(spark, source_dir)
    a = p.at(before).scores.select("shortage_group_key", F.col("total_risk_score").alias("total_before"),
                                   F.col("risk_level").alias("_lb"))
    b = p.at(after).scores.select("shortage_group_key", F.col("total_risk_score").alias("total_after"),
                                  F.col("risk_level").alias("_la"))
    return a.join(b, "shortage_group_key").select(
        "shortage_group_key", "total_before", "total_after",
        (F.col("total_after") - F.col("total_before")).alias("delta"),
        (F.col("_lb") != F.col("_la")).alias("level_changed"),
    )


def risk_score_history(spark: SparkSession, source_dir: str, quarters: int = 8) -> DataFrame:
    """Every group's scores at the as-of date and the quarter ends before it
    (``quarters`` dates in all): how risk has moved as licenses lapse and
    recalls age."""
    p = _p(spark, source_dir)
    dates = H.quarter_ends(p.as_of, quarters)
    return H.score_history(p.linked_master, p.demand, p.matched_recalls, dates, p.cfg)


# Listings and scenarios

def listing_price_changes(spark: SparkSession, source_dir: str, before: str = "2025-06-30", now: str = DEFAULT_AS_OF) -> DataFrame:
    """Which products of a group left or entered reimbursement between two days, and how prices moved."""
    p = _p(spark, source_dir)
    return L.price_changes(p.src.items, p.master.select("drug_code", "shortage_group_key"), before, now)


def reimbursement_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which none of a group's products was reimbursed, though some were before and after."""
    s = Sources.load(spark, source_dir)
    return L.unlisted_gaps(s.items, Pipeline(s.for_groups()).master.select("drug_code", "shortage_group_key"))


def annual_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reimbursement spending per group and claim year. Prices of years before or after all claims are left out."""
    s = Sources.load(spark, source_dir)
    year = T.number("claim_year").try_cast("int")
    years = s.claims.select(F.struct(F.min(year).alias("first"), F.max(year).alias("last"))).scalar()
    priced = L.listed_in_years(s.items, years.getField("first"), years.getField("last"))
    g = s.for_groups()
    return L.annual_spend(priced, D.linked_claims(s.claims, M.product_master(g.items, g.licenses)))


def manufacturer_exit_scenario(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What a manufacturer's exit would do to the groups that it supplies."""
    p = _p(spark, source_dir, as_of)
    return SC.manufacturer_exits(p.linked_master, p.components, p.demand, p.as_of, p.cfg)


def recall_supply_gap(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the recalls of the last year take off the market, and what is left."""
    p = _p(spark, source_dir, as_of)
    return SC.recall_gaps(p.src.recalls, p.linked_master, p.linked_claims, p.latest_year, p.as_of)


def risk_score_backtest(spark: SparkSession, source_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Score with what was known at a past date, and see which groups were recalled in the year after."""
    src = Sources.load(spark, source_dir)
    then = Pipeline(src.known_at(as_of), as_of=as_of)
    return SC.recall_outcomes(then.scores, R.matched_events(src.recalls, then.master), as_of)


def merged_strength_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.merged_strengths(_p(spark, source_dir).master)


# Approximate aggregates

def approx_group_manufacturers(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct manufacturers and codes per group. The sketches
    start small and exact, and grow to ``2**lg_k`` buckets in large groups
    (relative standard error 0.8% at 14)."""
    m = _p(spark, source_dir).master
    count = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0))
    return m.groupBy("shortage_group_key").agg(
        count(T.supplier_label("manufacturer")).alias("approx_manufacturers"),
        count(F.col("drug_code")).alias("approx_codes"),
    )


def substitute_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.substitute_clusters(_p(spark, source_dir).master)


def _with_signals(spark: SparkSession, source_dir: str, as_of: str) -> Pipeline:
    p = _p(spark, source_dir, as_of)
    return p.with_external(S.feed_signals(read_source(spark, source_dir, SIGNALS), p.master))


def external_signal_scores(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scores with an outside feed's shortage and price-or-exit scores blended in."""
    return _with_signals(spark, source_dir, as_of).scores


def external_signal_impact(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the outside feed changes in each group's total and level."""
    p = _with_signals(spark, source_dir, as_of)
    return S.signal_impact(p.components, p.cfg.weights)


def high_risk_alternatives(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Where patients could turn if a high-risk group runs short."""
    p = _p(spark, source_dir, as_of)
    return S.safer_alternatives(p.scores, p.master, p.supply, p.demand)


# Profiling and join discovery

def _tables(spark: SparkSession, source_dir: str) -> dict:
    s = Sources.load(spark, source_dir)
    return {ITEMS: s.items, LICENSES: s.licenses, CLAIMS: s.claims, RECALLS: s.recalls}


def profile_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return PR.profile_missing_values(_tables(spark, source_dir))


def profile_sample_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return PR.profile_sample_values(_tables(spark, source_dir))


def candidate_join_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return PR.candidate_join_columns(_tables(spark, source_dir))


def column_overlap_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.load(spark, source_dir)
    return PR.column_overlap_matrix(s.claims, s.items).drop("left_pos", "right_pos")


def best_join_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.load(spark, source_dir)
    return PR.best_join_pair(PR.column_overlap_matrix(s.claims, s.items))


def detect_id_url_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return PR.detect_id_url_columns(_tables(spark, source_dir))


def _harvest(spark: SparkSession, s: Sources) -> DataFrame:
    detected = PR.detect_id_url_columns({ITEMS: s.items})
    return PR.harvest_license_ids(s.items, PR.flagged_columns(detected, ITEMS))


def harvest_license_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return _harvest(spark, Sources.load(spark, source_dir))


def _mentioning(s: Sources, ids: DataFrame) -> DataFrame:
    found = PR.rows_mentioning_ids(s.licenses, ids, PR.variant_lengths(ids))
    return s.licenses.select("src_line", F.col("license_number").alias("license_no")).join(found, "src_line")


def rows_mentioning_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.load(spark, source_dir)
    return _mentioning(s, stage_table(_harvest(spark, s), "license_ids"))


def shared_item_claim_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.load(spark, source_dir)
    return SA.shared_item_claim_codes(s.claims, s.items)


def rows_with_selected_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.load(spark, source_dir)
    return SA.rows_with_selected_keys(s.claims, s.items, SA.shared_item_claim_codes(s.claims, s.items))


def preferred_first_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.load(spark, source_dir)
    return SA.preferred_first_sample(s.items, s.claims).select("src_line", "drug_code", "preferred")


def linked_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four samples that still join: items and claims of shared codes,
    licenses named by the sampled items' links, recalls of those licenses."""
    s = Sources.load(spark, source_dir)
    return SA.linked_samples(s.items, s.claims, s.licenses, s.recalls).select("sample", "src_line", "preferred")


def sample_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the preferred-first item sample as CSV under the source's own
    headers and return the file as read back."""
    s = Sources.load(spark, source_dir)
    sample = SA.preferred_first_sample(s.items, s.claims).drop("preferred")
    path = work_dir(spark, source_dir, "samples/benefit_items_csv")
    CSV.write_source_csv(sample, path, ITEMS)
    back = CSV.read_source_csv_back(spark, path, ITEMS)
    return back.select("src_line", "drug_code", "composition", "license_url")


def joinability_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken links among the four sources, one check per row."""
    s = Sources.load(spark, source_dir)
    ids = stage_table(_harvest(spark, s), "license_ids")
    matched = R.recall_matches(s.recalls, M.product_master(s.items, s.licenses))
    checks = [
        ("shared_codes", SA.shared_codes(s.claims, s.items).agg(F.count("*").alias("m")), 0),
        ("license_ids", ids.agg(F.count("*").alias("m")), 0),
        ("linked_licenses", _mentioning(s, ids).agg(F.count("*").alias("m")), 0),
        ("joinable_recalls", matched.agg(F.count_distinct("src_line").alias("m")), 0),
        ("claim_years", s.claims.agg(F.count_distinct(T.number("claim_year")).alias("m")), 1),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col("m").cast("bigint").alias("measure"),
                       (F.col("m") > floor).alias("ok")) for name, df, floor in checks]
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


# Raw extract files

def extract_decoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each file's encoding and records; files that no encoding decodes also go to the table ``quarantined_extracts``."""
    decoded = _saved(spark, source_dir, "extract_decoding", EX.extract_decoding(read_source(spark, source_dir, EXTRACTS)))
    _saved(spark, source_dir, "quarantined_extracts", EX.quarantined_extracts(decoded))
    return decoded


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return EX.source_profile(read_source(spark, source_dir, EXTRACTS))


def extract_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every decodable raw extract file, keyed by column name,
    ready to land in its source table's shape (see ``extracts.landed_table``)."""
    return EX.extract_records(read_source(spark, source_dir, EXTRACTS))


def scores_from_raw_files(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Risk scores straight from the raw extract files; those that no encoding
    decodes go to the table ``quarantined_extracts``."""
    extracts = read_source(spark, source_dir, EXTRACTS)
    extract_decoding(spark, source_dir)
    return Pipeline(Sources.land(extracts), as_of=as_of).scores


def extract_source_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many records of the raw files match no row of their source table.

    The table ``drifted_extracts`` names the files that hold such records.
    """
    extracts = read_source(spark, source_dir, EXTRACTS)
    tables = {dataset: read_source(spark, source_dir, table) for dataset, table in EX.DATASET_TABLES.items()}
    summaries = stage_table(EX.extract_decoding(extracts), "extract-summaries")
    files = stage_table(LA.unmatched_records(extracts, summaries, tables), "extract-drift")
    _saved(spark, source_dir, "drifted_extracts", files.where("unmatched_records > 0"))
    return LA.drift(files, extracts)


# Written stage tables

def scoring_refresh_run(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write master, supply, demand, recall and score tables and report the
    rows written."""
    return RF.refresh(Sources.load(spark, source_dir), tables_dir(spark, source_dir), as_of)


def optional_feature_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demand feature table that an earlier job left, in its fixed schema; no rows if there is none."""
    return read_optional_table(spark, RF.table_path(tables_dir(spark, source_dir), "demand"), DEMAND_SCHEMA)


def score_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the score table, then report its rows, the latest recall date
    behind it and when it was written."""
    p = _p(spark, source_dir)
    out = work_dir(spark, source_dir, "freshness")
    write_table(p.scores, RF.table_path(out, "scores"), S.SCORE_COLUMNS)
    written = read_table(spark, RF.table_path(out, "scores"))
    return X.score_freshness(written, p.recall)
