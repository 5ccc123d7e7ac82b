from shortfall.operators import master as M
from tests.helpers import table

URL = "https://x.example/Detail?licId="


def test_latest_version_compares_roc_dates_as_numbers(spark):
    items = table(spark, "benefit_items", [
        {"drug_code": "A1", "valid_from": "990101", "valid_to": "991231", "composition": "old"},
        {"drug_code": "A1", "valid_from": "1000101", "valid_to": "1000101", "composition": "new"},
        {"drug_code": "A1", "valid_from": "N/A", "valid_to": None, "composition": "undated"},
        {"drug_code": "B2", "valid_from": "1100101", "valid_to": "9991231", "composition": "b"},
        {"drug_code": "B2", "valid_from": "1100101", "valid_to": "9991231", "composition": "b-copy"},
    ])
    got = {r["drug_code"]: r for r in M.latest_item_versions(items).collect()}
    assert got["A1"]["valid_to"] == "1000101" and got["A1"]["versions"] == 3
    assert got["B2"]["src_line"] == 3 and got["B2"]["versions"] == 2


def test_earliest_license_wins_a_shared_key(spark):
    lic = table(spark, "drug_licenses", [
        {"license_number": "衛署藥製字第012345號"},
        {"license_number": "衛部藥輸字第112345號"},
        {"license_number": "第1234號"},
    ])
    rows = {r["src_line"]: r for r in M.license_keys(lic).collect()}
    assert rows[0]["license_key"] == rows[1]["license_key"] == "12345"
    assert rows[0]["is_key_winner"] and not rows[1]["is_key_winner"]
    assert rows[0]["key_collisions"] == 2
    assert rows[2]["license_key"] is None and rows[2]["is_key_winner"] is False and rows[2]["key_collisions"] is None


def test_master_fields_and_group_key(spark):
    items = table(spark, "benefit_items", [
        {"drug_code": "A1", "chinese_name": None, "composition": "para 0500 mg", "dosage_form": "錠劑",
         "atc_code": "n02be01", "plant_name": "Plant", "vendor": "Vendor", "license_url": URL + "01048352",
         "valid_to": "9991231"},
        {"drug_code": "B2", "chinese_name": "乙", "composition": None, "license_url": None, "valid_to": "9991231"},
    ])
    lic = table(spark, "drug_licenses", [
        {"license_number": "衛署藥製字第048352號", "chinese_name": "甲", "main_ingredients": "paracetamol",
         "dosage_form": "膜衣錠", "manufacturer_name": None, "applicant_name": "App", "manufacturer_country": "TW"},
    ])
    m = {r["drug_code"]: r for r in M.product_master(items, lic).collect()}
    a = m["A1"]
    assert a["license_no"] == "衛署藥製字第048352號" and a["matched_license"]
    assert a["product_name"] == "甲" and a["ingredient"] == "paracetamol" and a["dosage_form"] == "錠劑"
    assert a["manufacturer"] == "Plant" and a["applicant"] == "App" and a["country"] == "TW"
    assert a["shortage_group_key"] == "PARACETAMOL|錠劑|PARA 500MG|N02BE01"
    b = m["B2"]
    assert b["license_no"] is None and not b["matched_license"]
    assert b["shortage_group_key"] == "UNKNOWN|UNKNOWN|UNKNOWN|UNKNOWN"


def test_null_keys_never_match(spark):
    items = table(spark, "benefit_items", [{"drug_code": "A1", "license_url": None}])
    lic = table(spark, "drug_licenses", [{"license_number": "無字號"}])
    m = M.product_master(items, lic).collect()
    assert len(m) == 1 and m[0]["license_no"] is None


def test_empty_license_table(spark):
    items = table(spark, "benefit_items", [{"drug_code": "A1", "license_url": URL + "01048352"}])
    lic = table(spark, "drug_licenses", [])
    m = M.product_master(items, lic)
    assert m.columns == list(M.MASTER_COLUMNS)
    audit = M.match_summary(m).first()
    assert audit["master_rows"] == 1 and audit["matched_share"] == 0.0


def test_master_plan_has_no_python_and_no_cartesian(spark):
    items = table(spark, "benefit_items", [{"drug_code": "A1", "license_url": URL + "01048352"}])
    lic = table(spark, "drug_licenses", [{"license_number": "第048352號"}])
    plan = M.product_master(items, lic)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan
