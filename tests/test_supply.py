from shortfall.operators import supply as P

AS_OF = "2026-06-10"


def lmaster(spark, rows):
    schema = ("drug_code string, shortage_group_key string, license_no string, manufacturer string, "
              "country string, license_expiry_date string")
    return spark.createDataFrame(rows, schema)


def feats(spark, rows, as_of=AS_OF):
    return {r["shortage_group_key"]: r for r in P.supply_features(lmaster(spark, rows), as_of).collect()}


def test_two_makers_one_imported(spark):
    f = feats(spark, [("c1", "G", "L1", "M1", "TW", None), ("c2", "G", "L2", "M2", "US", None)])["G"]
    assert (f["active_license_count"], f["manufacturer_count"], f["import_manufacturer_ratio"],
            f["single_supplier_flag"], f["expiring_license_count"]) == (2, 2, 0.5, False, 0)


def test_single_domestic(spark):
    f = feats(spark, [("c1", "G", "L1", "M1", "TW", None)])["G"]
    assert (f["active_license_count"], f["manufacturer_count"], f["import_manufacturer_ratio"],
            f["single_supplier_flag"]) == (1, 1, 0.0, True)


def test_expiry_window(spark):
    f = feats(spark, [
        ("c1", "G", "L1", "M1", "TW", "2026/08/01"),
        ("c2", "G", "L2", "M2", "TW", "2026/01/01"),
        ("c3", "G", "L3", "M3", "JP", "2027/06/01"),
    ])["G"]
    assert f["active_license_count"] == 2 and f["expiring_license_count"] == 1
    assert f["manufacturer_count"] == 3 and abs(f["import_manufacturer_ratio"] - 1 / 3) < 1e-12


def test_window_edges(spark):
    rows = [("c1", "G", "L1", "M", "TW", "2026/06/09"), ("c2", "G", "L2", "M", "TW", "2026/06/10"),
            ("c3", "G", "L3", "M", "TW", "2026/12/07"), ("c4", "G", "L4", "M", "TW", "2026/12/08")]
    act = {r["drug_code"]: r for r in P.license_activity(lmaster(spark, rows), AS_OF).collect()}
    assert [act[c]["is_active"] for c in ("c1", "c2", "c3", "c4")] == [False, True, True, True]
    assert [act[c]["is_expiring"] for c in ("c1", "c2", "c3", "c4")] == [False, True, True, False]


def test_country_of_first_code_even_if_null(spark):
    f = feats(spark, [("c1", "G", "L1", "M1", None, None), ("c2", "G", "L2", "M1", "US", None)])["G"]
    assert f["import_manufacturer_ratio"] == 0.0


def test_labels_are_normalized(spark):
    f = feats(spark, [("c1", "G", " l1 ", " m1", " tw", None), ("c2", "G", "L1", "M1 ", "TW", None),
                      ("c3", "G", "  ", "  ", None, None)])["G"]
    assert f["active_license_count"] == 1 and f["manufacturer_count"] == 1


def test_cancellation_exposure(spark):
    # Made-up linked products and license records.
    schema = ("drug_code string, shortage_group_key string, license_no string, manufacturer string, "
              "country string, license_expiry_date string, license_src_line bigint")
    rows = [("c1", "G", "L1", "M", "TW", None, 1), ("c2", "G", "L2", "M", "TW", "2020/01/01", 2),
            ("c3", "G", "L3", "M", "TW", None, 3), ("c4", "G", "l3 ", "M", "TW", None, 3),
            ("c5", "H", None, "M", "TW", None, None), ("c6", "K", "L6", "M", "TW", None, 6)]
    act = P.license_activity(spark.createDataFrame(rows, schema), AS_OF)
    lic = spark.createDataFrame(
        [(1, "已註銷", None), (2, " ", "2021/01/01"), (3, None, None), (6, None, "2030/01/01")],
        "src_line bigint, cancel_status string, cancel_date string",
    )
    got = {r["shortage_group_key"]: tuple(r)[1:] for r in P.cancellation_exposure(act, lic, AS_OF).collect()}
    assert got == {"G": (3, 2, 2 / 3, 1), "H": (0, 0, 0.0, 0), "K": (1, 0, 0.0, 0)}
