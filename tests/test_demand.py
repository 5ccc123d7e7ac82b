from shortfall.operators import demand as D
from shortfall.functions.ranking import approx_tie_averaged_percentile, tie_averaged_percentile
from tests.helpers import table


def claims(spark, rows):
    return spark.createDataFrame(
        [(y, c, q, i) for i, (y, c, q) in enumerate(rows)],
        "claim_year string, drug_code string, bundled_qty_total string, src_line bigint")


def master(spark, pairs):
    return spark.createDataFrame(pairs, "drug_code string, shortage_group_key string")


def feats(spark, rows, pairs):
    return {r["shortage_group_key"]: r for r in D.demand_features(claims(spark, rows), master(spark, pairs)).collect()}


def test_one_year(spark):
    f = feats(spark, [("113", "a1", "100"), ("113", "a2", "300"), ("113", "b1", "200"), ("113", "zz", "999")],
              [("a1", "A"), ("a2", "A"), ("b1", "B")])
    assert f["A"]["total_claim_qty_latest_year"] == 400 and f["A"]["demand_share_within_group"] == 0.75
    assert f["A"]["demand_rank_percentile"] == 1.0 and f["B"]["demand_rank_percentile"] == 0.5
    assert f["B"]["demand_share_within_group"] == 1.0
    assert f["A"]["claim_qty_yoy_growth"] is None and f["A"]["claim_qty_3y_cv"] is None


def test_three_years(spark):
    f = feats(spark, [("111", "a", "100"), ("112", "a", "200"), ("113.0", "a ", "300"),
                      ("111", "b", "50"), ("112", "b", "50"), ("113", "b", "100")], [("a", "A"), ("b", "B")])
    assert abs(f["A"]["claim_qty_yoy_growth"] - 0.5) < 1e-12 and abs(f["A"]["claim_qty_3y_cv"] - 0.5) < 1e-12
    assert abs(f["B"]["claim_qty_yoy_growth"] - 1.0) < 1e-12
    assert abs(f["B"]["claim_qty_3y_cv"] - 0.4330127018922193) < 1e-12


def test_year_gap_and_zero_total(spark):
    f = feats(spark, [("111", "a", "100"), ("113", "a", "300"), ("113", "b", "0"), ("113", "b2", "-")],
              [("a", "A"), ("b", "B"), ("b2", "B")])
    assert f["A"]["claim_qty_yoy_growth"] is None and f["A"]["claim_qty_3y_cv"] is None
    assert f["B"]["demand_share_within_group"] == 0.0


def test_rows_without_year_or_code_drop(spark):
    got = D.claims_clean(claims(spark, [(None, "a", "1"), ("x", "a", "1"), ("113", "  ", "1"), ("113", " a ", None)]))
    rows = got.collect()
    assert len(rows) == 1 and rows[0]["drug_code"] == "a" and rows[0]["claim_qty"] == 0.0


def _pcts(spark, values, fn):
    df = spark.createDataFrame([(f"g{i}", float(v)) for i, v in enumerate(values)], "k string, v double")
    return {r["k"]: r["p"] for r in fn(df, "k", "v", "p").collect()}


def test_tie_averaged_percentile(spark):
    got = _pcts(spark, [10, 20, 20, 30], tie_averaged_percentile)
    assert [got[f"g{i}"] for i in range(4)] == [0.25, 0.625, 0.625, 1.0]


def test_percentile_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.choice([0, 1, 2, 5, 5, 5, 10]) * rnd.choice([1, 1, 3]) + rnd.random() * (rnd.random() < 0.3)
              for _ in range(3000)]
    exact = _pcts(spark, values, lambda d, k, v, o: tie_averaged_percentile(d, k, v, o, buckets=16))
    approx = _pcts(spark, values, approx_tie_averaged_percentile)
    n = len(values)
    for i, v in enumerate(values):
        less = sum(1 for w in values if w < v)
        ties = sum(1 for w in values if w == v)
        want = (less + (ties + 1) / 2) / n
        assert abs(exact[f"g{i}"] - want) < 1e-12
        assert abs(approx[f"g{i}"] - want) <= 0.01
    order = sorted(range(n), key=lambda i: values[i])
    assert all(approx[f"g{a}"] <= approx[f"g{b}"] for a, b in zip(order, order[1:]))


def test_claims_keep_their_quantities_and_bad_years_drop_alone(spark):
    texts = ["0.12345678", "0.0000004", "1e33", "-", None]
    rows = [{"claim_year": "113", "drug_code": f"C{i}", "bundled_qty_total": q} for i, q in enumerate(texts)]
    rows += [{"claim_year": y, "drug_code": "D", "bundled_qty_total": "1"} for y in ("1e12", "Infinity", "NaN", "x")]
    got = {r["drug_code"]: r["claim_qty"] for r in D.claims_clean(table(spark, "benefit_claims", rows)).collect()}
    assert {k: v for k, v in got.items() if k != "D"} == {"C0": 0.12345678, "C1": 4e-7, "C2": 1e33, "C3": 0.0, "C4": 0.0}
    assert "D" not in got
    sums = {r["drug_code"]: r["q"] for r in D.claims_typed(table(spark, "benefit_claims", rows)).select("drug_code", D.quantity().alias("q")).collect()}
    assert sums["C1"] == 4e-7 and sums["C2"] == 1e33
