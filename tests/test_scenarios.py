"""What-if jobs against running the plain jobs on changed tables. All records are made up."""

import random

import pytest
from pyspark.sql import functions as F

from shortfall.functions import text as T
from shortfall.operators import demand as D
from shortfall.operators import listings as L
from shortfall.operators import recalls as R
from shortfall.operators import scenarios as SC
from shortfall.operators import scoring as S
from shortfall.operators import supply as P
from shortfall.plans.pipeline import Pipeline, Sources
from tests.helpers import table

AS_OF = "2026-06-30"
LMASTER = ("drug_code string, shortage_group_key string, license_no string, manufacturer string, country string, "
           "license_expiry_date string, product_name string, license_src_line bigint")


@pytest.fixture(scope="module")
def lmaster(spark):
    r = random.Random(3)
    rows = []
    for i in range(90):
        maker = r.choice(["North", "north ", "South", "East", None, " "])
        rows.append((f"C{i:02d}", f"G{r.randrange(40)}", r.choice([None, *(f"L{n}" for n in range(20))]), maker,
                     r.choice(["TW", "US", None]), r.choice([None, "2020/1/1", "2026/8/1", "2030/1/1"]), f"P{i}", i))
    return spark.createDataFrame(rows, LMASTER).cache()


def test_manufacturer_exits_equal_removing_each(spark, lmaster):
    groups = [f"G{i}" for i in range(40)]
    demand = spark.createDataFrame([(g, 10.0 * i, i / 40, 0.5, None, None) for i, g in enumerate(groups) if i % 3],
                                   "shortage_group_key string, total_claim_qty_latest_year double, demand_rank_percentile double, "
                                   "demand_share_within_group double, claim_qty_yoy_growth double, claim_qty_3y_cv double")

    def scores(rows):
        feats = S.assemble_features(lmaster, P.supply_features(rows, AS_OF), demand, None)
        return S.component_scores(feats)

    level = {"Low": 0, "Medium": 1, "High": 2}
    active = lambda rows: {r[0] for r in P.license_activity(rows, AS_OF).where("is_active").select("shortage_group_key").collect()}
    read = lambda c: {r.shortage_group_key: level[r.risk_level] for r in S.scores_from_components(c).collect()}
    now, had, qty = read(scores(lmaster)), active(lmaster), {r[0]: r[1] for r in demand.collect()}
    want = {}
    for maker in ("NORTH", "SOUTH", "EAST"):
        own = T.supplier_label("manufacturer").eqNullSafe(maker)
        rest = lmaster.where(~own)
        supplied = {r[0] for r in lmaster.where(own).select("shortage_group_key").collect()}
        left, still, after = {r[0] for r in rest.select("shortage_group_key").collect()}, active(rest), read(scores(rest))
        lost = {g for g in supplied if g in had and g not in still}
        raised = {g for g in supplied - lost if g in left and after[g] > now[g]}
        want[maker] = (len(supplied), len(lost), sum(qty.get(g, 0) for g in lost), len(raised))
    got = SC.manufacturer_exits(lmaster, scores(lmaster), demand, AS_OF).collect()
    assert {r.manufacturer: tuple(r)[1:] for r in got} == want
    assert sum(r.lost_groups for r in got) and sum(r.raised_groups for r in got)


def test_code_hit_by_several_recalls_counts_once(spark):
    master = spark.createDataFrame(
        [("A", "G", "第012345號", "M1", "TW", None, "one", 1), ("B", "G", "第054321號", "M2", "TW", None, "two", 2),
         ("C", "G", None, "M3", "TW", None, "three", 3), ("D", "H", "第077777號", "M1", "TW", None, "two", 4)], LMASTER)
    recalls = table(spark, "drug_recalls", [
        {"notice_date": "2026/6/30", "license_numbers": "第012345號", "product": "two"},
        {"notice_date": "2025-06-30", "license_numbers": "第012345號、第012345號"},
        {"notice_date": "2026/1/1", "product": " three"},
        {"notice_date": "2025/6/29", "license_numbers": "第054321號"},  # too old
        {"notice_date": "soon", "license_numbers": "第077777號"},
    ])
    claims = table(spark, "benefit_claims", [{"claim_year": "114", "drug_code": c, "bundled_qty_total": q} for c, q in (("A", "30"), ("A", "10"), ("B", "60"))])
    linked = D.linked_claims(claims, master)
    got = SC.recall_gaps(recalls, master, linked, D.latest_year(linked), AS_OF).collect()
    assert [tuple(r) for r in got] == [("G", 2, 40.0, 0.4, 1, 1, False)]


def test_price_changes_follow_their_law_and_ignore_repeats(spark):
    r = random.Random(8)
    day = lambda: r.choice(["1140101", "1140630", "1140701", "1150630", "1150701", "9991231", "N/A", None, "990101"])
    rows = [{"drug_code": f"C{r.randrange(25)}", "valid_from": day(), "valid_to": day(), "price": r.choice(["0", "5", "7.5", "10", "-", None])} for _ in range(300)]
    groups = spark.createDataFrame([(f"C{i}", f"G{i % 6}") for i in range(25)], "drug_code string, shortage_group_key string")
    changes = lambda data: sorted(map(tuple, L.price_changes(table(spark, "benefit_items", data), groups, "2025-06-30", AS_OF).collect()))
    got = changes(rows)
    assert got == changes(rows + [dict(x) for x in rows])

    def at(code, d):
        n = lambda x: float(x) if x and x.isdigit() else None
        ok = [(n(x["valid_from"]), -i, x["price"]) for i, x in enumerate(rows)
              if x["drug_code"] == code and None not in (n(x["valid_from"]), n(x["valid_to"])) and n(x["valid_from"]) <= d <= n(x["valid_to"])]
        return (True, float(p) if (p := max(ok)[2]) and p != "-" else None) if ok else (False, None)

    for key, before, now, out, new, cuts, mean in got:
        codes = [(at(f"C{i}", 1140630), at(f"C{i}", 1150630)) for i in range(25) if f"G{i % 6}" == key]
        both = [(a[1], b[1]) for a, b in codes if a[0] and b[0] and a[1] is not None and b[1] is not None]
        moves = [(b - a) / a for a, b in both if a > 0]
        assert now == before - out + new
        assert (before, now, cuts) == (sum(a[0] for a, _ in codes), sum(b[0] for _, b in codes), sum(b < a for a, b in both))
        assert mean == (pytest.approx(sum(moves) / len(moves)) if moves else None)


def test_later_recalls_never_change_the_backtest_groups(spark):
    items = table(spark, "benefit_items", [
        {"drug_code": "A", "composition": "X 1MG", "valid_from": "1100101", "valid_to": "9991231", "license_url": "http://x?licId=01012345"},
        {"drug_code": "B", "composition": "Y 1MG", "valid_from": "1100101", "valid_to": "9991231"}])
    licenses = table(spark, "drug_licenses", [{"license_number": "第012345號", "expiry_date": "2027/1/1"}])
    claims = table(spark, "benefit_claims", [{"claim_year": y, "drug_code": "A", "qty_total": "5", "bundled_qty_total": "5"} for y in ("112", "113", "114")])
    old = {"recall_level": "1", "notice_date": "2025/6/30", "license_numbers": "第012345號"}
    later = [{"recall_level": "1", "notice_date": d, "license_numbers": "第012345號"} for d in ("2025/7/1", "2026/6/30", "2026/7/1", None)]

    def run(recalls):
        src = Sources(items, licenses, claims, table(spark, "drug_recalls", recalls))
        then = Pipeline(src.known_at("2025-06-30"), as_of="2025-06-30")
        assert then.linked_claims.agg(F.max("claim_year")).first()[0] == 113
        out = SC.recall_outcomes(then.scores, R.matched_events(src.recalls, then.master), "2025-06-30")
        return {r.risk_level: tuple(r)[1:] for r in out.collect()}

    before, after = run([old]), run([old, *later])
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()} and sum(v[0] for v in after.values()) == 2
    assert sum(v[1] for v in before.values()) == 0 and sum(v[1] for v in after.values()) == sum(v[2] for v in after.values()) == 1
    assert run([old, later[2], later[3]]) == before


def test_true_strengths(spark):
    cases = {"0.05 MG": "0.05MG", "00.5 mg": "0.5MG", "5.00MG": "5MG", "5.0  mg": "5MG", "1,000 IU": "1,000IU", "0．050MG": "0.05MG",
             "10.0MG / 2.50ML": "10MG / 2.5ML", "100 MG": "100MG", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.t for r in df.select("s", T.true_strength("s").alias("t")).collect()} == cases
    master = spark.createDataFrame([("a", "G", "0.05MG"), ("b", "G", "0.5MG"), ("c", "G", "0.50 mg"), ("d", "H", "1MG"), ("e", "H", "1.0MG")],
                                   "drug_code string, shortage_group_key string, strength string")
    assert {tuple(r) for r in SC.merged_strengths(master).collect()} == {("G", "0.05MG", 1), ("G", "0.5MG", 2)}


def test_very_large_quantities_are_summed_whole(spark):
    rows = [{"claim_year": "114", "drug_code": "A", "bundled_qty_total": "1e30"}] * 150 + [{"claim_year": "114", "drug_code": "B", "bundled_qty_total": q} for q in ("0.1", "0.2", "0.3")]
    rows += [{"claim_year": "114", "drug_code": "C", "bundled_qty_total": q} for q in ("0.3", "0.2", "0.1")]
    master = spark.createDataFrame([("A", "G"), ("B", "H"), ("C", "I")], "drug_code string, shortage_group_key string")
    linked = D.linked_claims(table(spark, "benefit_claims", rows), master)
    got = {r.shortage_group_key: r for r in D.demand_percentile(D.annual_group_demand(linked), D.latest_year(linked)).collect()}
    assert got["G"].total_claim_qty_latest_year == pytest.approx(1.5e32)
    assert got["H"].demand_rank_percentile == got["I"].demand_rank_percentile


def test_spending_meets_one_row_per_code(spark):
    from shortfall.operators import listings as L

    items = spark.createDataFrame(
        [(1, "A", "1100101", "1101231", "2"), (2, "A", "1110101", "9991231", "4"), (3, "B", "0900101", "9991231", "1")],
        "src_line long, drug_code string, valid_from string, valid_to string, price string",
    )
    assert L.price_stretches(items).count() == 2
    claims = spark.createDataFrame(
        [("g", "A", 110, 10, 0.0), ("g", "A", 111, 10, 0.0), ("g", "B", 2_000_000_000, 5, 0.0), ("g", "C", 111, 1, 0.0)],
        "shortage_group_key string, drug_code string, claim_year int, qty int, qty_large double",
    )
    got = {r.claim_year: (r.claim_qty, r.spend, r.unpriced_qty) for r in L.annual_spend(items, claims).collect()}
    assert got == {110: (10.0, 20.0, 0.0), 111: (11.0, 40.0, 1.0), 2_000_000_000: (5.0, 0.0, 5.0)}


def test_spending_reads_only_what_it_needs(spark, tmp_dir):
    from shortfall.plans import jobs

    item = {"chinese_name": "x", "vendor": "v", "plant_name": "p", "license_url": "http://x?licId=01012345"}
    periods = [("A", "1100101", "1101231", "9"), ("A", "1120101", "1120630", "2"), ("A", "1120701", "9991231", "4"), ("A", "1120701", "9991231", "5"),
               ("A", "1150101", "9991231", "7"), ("B", "N/A", None, "1"), ("B", "1130631", "1130631", "3"), ("C", "990101", "1111231", "1")]
    rows = {
        "benefit_items": [item | {"drug_code": c, "composition": None if c == "B" else f"{c} 1MG", "valid_from": f, "valid_to": t, "price": p} for c, f, t, p in periods],
        "drug_licenses": [{"license_number": "第012345號", "main_ingredients": "X", "dosage_form": "f"}],
        "benefit_claims": [{"claim_year": y, "drug_code": c, "bundled_qty_total": "10"} for y, c in (("113.9", "A "), ("113.9", "A"), ("114", "A"), ("113", "B"), ("113", "C"), (None, "A"), ("114", "D"))],
        "drug_recalls": [{}],
    }
    for name, data in rows.items():
        table(spark, name, data).write.parquet(f"{tmp_dir}/{name}.parquet")
    spent = jobs.annual_spend(spark, tmp_dir)
    assert sorted(map(tuple, spent.collect())) == [
        ("X|F|A 1MG|UNKNOWN", 113, 20.0, 80.0, 0.0), ("X|F|A 1MG|UNKNOWN", 114, 10.0, 40.0, 0.0),
        ("X|F|C 1MG|UNKNOWN", 113, 10.0, 0.0, 10.0), ("X|F|UNKNOWN|UNKNOWN", 113, 10.0, 0.0, 10.0)]
    plan = spent._jdf.queryExecution().optimizedPlan().toString()
    assert not any(f"{c}, {c}#" in plan for c in ("chinese_name", "vendor", "plant_name"))
    full, narrow = Sources.load(spark, tmp_dir), Sources.load(spark, tmp_dir).for_groups()
    groups = lambda s: sorted(map(tuple, Pipeline(s).master.select("drug_code", "shortage_group_key").collect()))
    assert groups(full) == groups(narrow)
    listed = L.listed_in_years(full.items, F.lit(113), F.lit(114)).select("src_line").collect()
    assert sorted(r[0] for r in listed) == [2, 3, 6]


def test_gaps_from_unbroken_periods_equal_brute_force(spark):
    import datetime as dt

    r = random.Random(4)
    first = dt.date(2023, 12, 1)
    roc = lambda n: str((first + dt.timedelta(n)).year - 1911) + (first + dt.timedelta(n)).strftime("%m%d")
    rows, days = [{"drug_code": "C1", "valid_from": "N/A", "valid_to": "1130101"}, {"drug_code": "C2", "valid_from": "1121201"}], {}
    for _ in range(60):
        code, start, length = f"C{r.randrange(12)}", r.randrange(120), r.randrange(-3, 12)  # some end before they start
        rows += [{"drug_code": code, "valid_from": roc(start), "valid_to": roc(start + length)}] * r.choice([1, 1, 2])
        days.setdefault(code, set()).update(range(start, start + length + 1))
    items = table(spark, "benefit_items", rows)

    def runs(held):
        starts, ends = [sorted(d for d in held if d + step not in held) for step in (-1, 1)]
        return list(zip(starts, ends))

    number = lambda day: (day - first).days
    got = sorted((x.drug_code, number(x.start), number(x.end)) for x in L.unbroken_periods(items).collect())
    assert got == sorted((code, *run) for code, held in days.items() for run in runs(held)) and len(got) < len(rows)
    groups = spark.createDataFrame([(f"C{i}", f"G{i % 4}") for i in range(12)], "drug_code string, shortage_group_key string")
    want = []
    for g in range(4):
        held = runs(set().union(*(days.get(f"C{i}", set()) for i in range(g, 12, 4))))
        want += [(f"G{g}", end + 1, start - 1, start - end - 1) for (_, end), (start, _) in zip(held, held[1:])]
    assert sorted((x.shortage_group_key, number(x.gap_start), number(x.gap_end), x.days) for x in L.unlisted_gaps(items, groups).collect()) == want
