from shortfall.operators import recalls as R

AS_OF = "2026-06-10"


def master(spark):
    return spark.createDataFrame(
        [("c1", "G1", "衛署藥製字第006316號", "甲錠"), ("c2", "G2", "衛署藥製字第023151號", "乙錠"),
         ("c3", "G3", None, None)],
        "drug_code string, shortage_group_key string, license_no string, product_name string")


def recalls(spark, rows):
    return spark.createDataFrame(
        [(lv, d, p, lic, f"n{i}", i) for i, (lv, d, p, lic) in enumerate(rows)],
        "recall_level string, notice_date string, product string, license_numbers string, notice_no string, "
        "src_line bigint")


def features(spark, rows, as_of=AS_OF):
    return {r["shortage_group_key"]: r for r in R.recall_features(recalls(spark, rows), master(spark), as_of).collect()}


def test_match_tiers_and_windows(spark):
    f = features(spark, [
        ("第一級", "2026/05/01", "錯名", "衛署藥製字第006316號"),
        ("2", "2025/07/01", "甲錠", "衛署藥製字第006316號"),
        ("2", "2026/01/01", ' "乙" 錠 ', ""),
        ("3", "2026/02/01", "甲錠", "衛署藥製字第999999號"),
    ])
    g1, g2, g3 = f["G1"], f["G2"], f["G3"]
    assert (g1["recall_count_12m"], g1["recall_count_24m"], g1["severe_recall_flag"], g1["match_confidence"]) == (
        2, 2, True, "high")
    assert (g2["recall_count_12m"], g2["recall_count_24m"], g2["severe_recall_flag"], g2["match_confidence"]) == (
        1, 1, False, "low")
    assert (g3["recall_count_12m"], g3["recall_count_24m"], g3["severe_recall_flag"], g3["match_confidence"],
            g3["latest_recall_date"]) == (0, 0, False, "none", None)


def test_calendar_months_and_leap_day(spark):
    f = features(spark, [("2", "2023/02/28", "", "第006316號"), ("2", "2023/02/27", "", "第006316號"),
                         ("2", "2024/03/01", "", "第006316號")], as_of="2024-02-29")
    assert f["G1"]["recall_count_12m"] == 1 and f["G1"]["recall_count_24m"] == 2


def test_old_severe_recall_still_flags(spark):
    f = features(spark, [("1", "2016/06/01", "", "第006316號")])
    assert f["G1"]["recall_count_24m"] == 0 and f["G1"]["severe_recall_flag"]


def test_one_recall_counts_once_per_group_and_copies_count(spark):
    m = spark.createDataFrame(
        [("c1", "G1", "第006316號", "甲"), ("c2", "G1", "第023151號", "乙")],
        "drug_code string, shortage_group_key string, license_no string, product_name string")
    r = recalls(spark, [("2", "2026/05/01", "x", "第006316號、第023151號"),
                        ("2", "2026/05/02", "y", "第006316號"), ("2", "2026/05/02", "y", "第006316號")])
    f = {x["shortage_group_key"]: x for x in R.recall_features(r, m, AS_OF).collect()}
    assert f["G1"]["recall_count_12m"] == 3


def test_nameless_keyless_recall_matches_nothing(spark):
    got = R.recall_matches(recalls(spark, [("2", "2026/05/01", "  ", " ")]), master(spark)).collect()
    assert got == []


def test_dates_and_quarantine(spark):
    r = recalls(spark, [("1", "2024/3/5", "a", ""), ("1", "2024-03-05", "a", ""), ("1", "待補", "a", ""),
                        ("1", "", "a", "")])
    ev = {x["src_line"]: x for x in R.recall_events_clean(r).collect()}
    assert str(ev[0]["recall_date"]) == "2024-03-05" == str(ev[1]["recall_date"])
    assert ev[2]["date_valid"] is False and ev[3]["recall_date"] is None
    assert sorted(x["src_line"] for x in R.quarantined_recalls(r).collect()) == [2, 3]
