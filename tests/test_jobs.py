import csv
import datetime
import os
import shutil

import pytest

from shortfall.operators import sampling as SA
from shortfall.plans import jobs
from shortfall.plans import refresh as RF
from shortfall.session import content_tag
from shortfall.sources.raw import HEADERS
from shortfall.sources.tables import current_version, read_table, write_table
from tests.helpers import table

# Made-up records for the tests, by English column name.
RECORDS = {
    "benefit_items": [
        {"drug_code": "X1", "composition": "ZORVALINE 10MG", "dosage_form": "TABLET", "atc_code": "Q01AA01",
         "valid_from": "1100101", "valid_to": "9991231", "license_url": "https://example.org/q?licId=90071234"},
        {"drug_code": "X2", "composition": "MELTOPRIN 5MG", "dosage_form": "CAPSULE", "atc_code": "Q02BB02",
         "valid_from": "1100101", "valid_to": "9991231"},
    ],
    "drug_licenses": [
        {"license_number": "第071234號", "expiry_date": "2026/12/1", "main_ingredients": "ZORVALINE",
         "manufacturer_name": "Plant, \"North\"", "manufacturer_country": "TW"},
    ],
    "benefit_claims": [
        {"claim_year": "2024", "drug_code": "X1", "bundled_qty_total": "10.5"},
        {"claim_year": "2025", "drug_code": "X1", "bundled_qty_total": "20"},
        {"claim_year": "2025", "drug_code": "X2", "bundled_qty_total": "1"},
    ],
    "drug_recalls": [
        {"recall_level": "1", "notice_no": "N1", "notice_date": "2026/5/2", "product": "line one\nline two", "license_numbers": "第071234號"},
        {"recall_level": "2", "notice_no": "N2", "notice_date": "soon", "product": "OTHER", "license_numbers": None},
    ],
}


@pytest.fixture()
def csv_dir(tmp_dir):
    """The records as CSV files under the sources' own headers."""
    for name, rows in RECORDS.items():
        with open(os.path.join(tmp_dir, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f)
            out.writerow([source for _, source in HEADERS[name]])
            out.writerows([[row.get(column) for column, _ in HEADERS[name]] for row in rows])
    return tmp_dir


def test_scores_from_csv_files(spark, csv_dir):
    scores = {r["shortage_group_key"].split("|")[0]: r for r in jobs.risk_scores(spark, csv_dir).collect()}
    assert len(scores) == 2
    linked = next(r for r in scores.values() if r["recall_score"] > 0)
    assert linked["recall_score"] == 100.0  # one severe recall within a year
    master = jobs.product_master(spark, csv_dir).collect()
    assert {r["drug_code"]: r["matched_license"] for r in master} == {"X1": True, "X2": False}


def test_missing_feature_table_makes_its_component_unavailable(spark, csv_dir):
    before = {r["shortage_group_key"]: r for r in jobs.risk_scores(spark, csv_dir).collect()}
    shutil.rmtree(RF.table_path(jobs.tables_dir(spark, csv_dir).removeprefix("file:"), "recall"))
    after = {r["shortage_group_key"]: r for r in jobs.score_written_features(spark, csv_dir).collect()}
    assert after.keys() == before.keys()
    for key, row in after.items():
        assert row["recall_score"] == 0 and row["supply_score"] == before[key]["supply_score"]
        rest = (35 * row["supply_score"] + 25 * row["demand_score"]) / 60
        assert row["total_risk_score"] == pytest.approx(rest)


def test_as_of_date_is_a_parameter(spark, csv_dir):
    active = lambda day: sum(r["active_license_count"] for r in jobs.supply_features(spark, csv_dir, as_of=day).collect())
    assert active("2026-06-30") == 1 and active("2027-01-01") == 0


def test_unreadable_dates_are_set_aside(spark, csv_dir):
    assert jobs.recall_events_clean(spark, csv_dir).count() == 2
    aside = read_table(spark, RF.table_path(jobs.tables_dir(spark, csv_dir), "quarantined_recalls")).collect()
    assert [(r["notice_no"], r["notice_date"]) for r in aside] == [("N2", "soon")]


def test_optional_scan_without_a_table(spark, csv_dir):
    assert jobs.optional_feature_scan(spark, csv_dir).count() == 0
    jobs.demand_features(spark, csv_dir)
    assert jobs.optional_feature_scan(spark, csv_dir).count() == 2


def test_content_tag_follows_rows_not_their_order(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    same = spark.createDataFrame([(2, None), (1, "x")], "k int, v string")
    other = spark.createDataFrame([(1, "x"), (2, "")], "k int, v string")
    assert content_tag(a) == content_tag(same) != content_tag(other)


def test_results_for_two_dates_can_be_joined(spark, csv_dir):
    # an earlier result stays readable after its job ran again
    before, after = (jobs.supply_features(spark, csv_dir, as_of=day) for day in ("2026-06-30", "2027-01-01"))
    both = before.alias("b").join(after.alias("a"), "shortage_group_key").selectExpr("sum(b.active_license_count)", "sum(a.active_license_count)")
    assert tuple(both.first()) == (1, 0)


def test_a_stopped_write_leaves_the_old_table_current(spark, tmp_dir):
    path, rows = os.path.join(tmp_dir, "t"), lambda n: spark.range(n)
    write_table(rows(3), path)
    write_table(rows(5), path)
    newest = current_version(spark, path)
    os.remove(os.path.join(newest, "_SUCCESS"))
    assert read_table(spark, path).count() == 3
    write_table(rows(7), path)
    assert read_table(spark, path).count() == 7


def test_freshness_reports_the_scores_written_last(spark, csv_dir):
    start = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    row = jobs.score_freshness(spark, csv_dir).first()
    assert (row["scored_rows"], row["latest_recall_date"]) == (2, datetime.date(2026, 5, 2))
    assert abs((row["written_at"] - start).total_seconds()) < 600


def test_approximate_counts_are_exact_for_small_groups(spark, csv_dir):
    got = {r["shortage_group_key"].split("|")[0]: (r["approx_manufacturers"], r["approx_codes"]) for r in jobs.approx_group_manufacturers(spark, csv_dir).collect()}
    assert got == {"ZORVALINE": (1, 1), "MELTOPRIN 5MG": (0, 1)}


def test_linked_samples_prefer_rows_that_join(spark):
    # Made-up rows: the later ones of each table join, the earlier ones fill up.
    items = table(spark, "benefit_items", [{"drug_code": c, "license_url": u} for c, u in (("Z1", None), ("Z2", None), ("A1", "x?licId=01000077"), ("A2 ", "x?licid=02000088"))])
    claims = table(spark, "benefit_claims", [{"drug_code": c} for c in ("Q", "A2", " A1", "R")])
    licenses = table(spark, "drug_licenses", [{"license_number": f"第{n}號", "package_barcode": b} for n, b in (("000011", None), ("000022", "1000077"), ("000033", "9902000088"), ("000044", "77"))])
    recalls = table(spark, "drug_recalls", [{"license_numbers": x} for x in ("第000011號", None, "第000044號、第000033號", "第000022號")])
    got = SA.linked_samples(items, claims, licenses, recalls, 3).collect()
    chosen = lambda name: sorted((r["src_line"], r["preferred"]) for r in got if r["sample"] == name)
    assert chosen("benefit_items") == [(0, False), (2, True), (3, True)]
    assert chosen("benefit_claims") == [(0, False), (1, True), (2, True)]
    assert chosen("drug_licenses") == [(0, False), (1, True), (2, True)]
    assert chosen("drug_recalls") == [(0, True), (2, True), (3, True)]
