import pytest
from pyspark.sql import functions as F

from shortfall.operators import scoring as S


def master(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "shortage_group_key string")



@pytest.mark.parametrize("total,level", [(0.0, "Low"), (39.999, "Low"), (40.0, "Medium"), (69.99, "Medium"),
                                         (70.0, "High"), (100.0, "High")])
def test_level_thresholds(spark, total, level):
    df = spark.createDataFrame([(total,)], "t double")
    assert df.select(S.risk_level(F.col("t"))).first()[0] == level


def test_full_example(spark):
    m = master(spark, ["G"])
    supply = spark.createDataFrame([("G", 1, 1, 0.0, True, 0)],
                                   "shortage_group_key string, active_license_count bigint, manufacturer_count bigint, "
                                   "import_manufacturer_ratio double, single_supplier_flag boolean, "
                                   "expiring_license_count bigint")
    demand = spark.createDataFrame([("G", 100.0, 1.0, 1.0, None, None)],
                                   "shortage_group_key string, total_claim_qty_latest_year double, "
                                   "demand_rank_percentile double, demand_share_within_group double, "
                                   "claim_qty_yoy_growth double, claim_qty_3y_cv double")
    recall = spark.createDataFrame([("G", 1, 1, True, "2026-05-01", "high")],
                                   "shortage_group_key string, recall_count_12m bigint, recall_count_24m bigint, "
                                   "severe_recall_flag boolean, latest_recall_date string, match_confidence string")
    r = S.risk_scores(m, supply, demand, recall).first()
    assert (r["supply_score"], r["demand_score"], r["recall_score"]) == (80.0, 90.0, 100.0)
    assert r["total_risk_score"] == pytest.approx(88.125) and r["risk_level"] == "High"
    assert r["risk_explanation"] == ("Rule-based score reflects high supply fragility, high demand pressure, "
                                     "strong recall signal.")


def test_no_feature_tables(spark):
    r = S.risk_scores(master(spark, ["G"]), None, None, None).first()
    assert (r["supply_score"], r["demand_score"], r["recall_score"], r["total_risk_score"], r["risk_level"]) == (
        0.0, 0.0, 0.0, 0.0, "Low")
    assert r["risk_explanation"] == "Low current rule-based signal across available features."


def test_external_score_alone(spark):
    ext = spark.createDataFrame([("G", 100.0)], "shortage_group_key string, global_shortage_score double")
    r = S.risk_scores(master(spark, ["G"]), None, None, None, external=ext).first()
    assert r["total_risk_score"] == 100.0 and r["risk_level"] == "High"
    assert r["risk_explanation"] == "Rule-based score reflects global shortage signal."


def test_null_terms_count_zero_and_weights_scale(spark):
    m = master(spark, ["G"])
    supply = spark.createDataFrame([("G", None, None, None, None, None)],
                                   "shortage_group_key string, active_license_count bigint, manufacturer_count bigint, "
                                   "import_manufacturer_ratio double, single_supplier_flag boolean, "
                                   "expiring_license_count bigint")
    supply = supply.withColumn("manufacturer_count", F.lit(0).cast("bigint"))
    comps = S.component_scores(S.assemble_features(m, supply, None, None))
    assert comps.first()["supply_score"] == 60.0
    a = S.scores_from_components(comps, {"supply_score": 35}).first()["total_risk_score"]
    b = S.scores_from_components(comps, {"supply_score": 3.5, "demand_score": 2.5}).first()["total_risk_score"]
    assert a == b == 60.0
    zero = S.scores_from_components(comps, {"demand_score": 1}).first()["total_risk_score"]
    assert zero == 0.0
