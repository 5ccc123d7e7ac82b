import random

from shortfall.operators import profiling as PR
from shortfall.plans import jobs
from shortfall.sources import extracts as EX


def test_missing_ratio_and_candidates(spark):
    df = spark.createDataFrame([("A1", "x", "3", 0), ("A2", None, "", 1)],
                               "drug_code string, name string, quantity string, src_line bigint")
    miss = {r["column_name"]: r for r in PR.profile_missing_values({"t": df}).collect()}
    assert miss["name"]["missing_ratio"] == 0.5 and miss["quantity"]["missing_ratio"] == 0.0
    assert miss["drug_code"]["row_count"] == 2


def test_join_keys_are_found_by_their_values(spark):
    codes = [(f"A{i}", "same", f"https://x.example/a?licId={i}" if i == 3 else None, i) for i in range(30)]
    items = spark.createDataFrame(codes, "code string, kind string, link string, src_line bigint")
    claims = spark.createDataFrame([(f" A{i} ", "same", str(i), i) for i in range(5, 30)], "claimed string, kind string, amount string, src_line bigint")
    got = {(r["table_name"], r["column_name"]): r["is_candidate"] for r in PR.candidate_join_columns({"i": items, "c": claims}).collect()}
    assert got == {("i", "code"): True, ("i", "kind"): False, ("i", "link"): True,
                   ("c", "claimed"): True, ("c", "kind"): False, ("c", "amount"): False}


def test_join_keys_of_the_raw_sources(spark, data_dir):
    got = {(r["table_name"], r["column_name"]) for r in jobs.candidate_join_columns(spark, f"{data_dir}/sf0.01").where("is_candidate").collect()}
    assert {("benefit_items", "drug_code"), ("benefit_claims", "drug_code"), ("drug_licenses", "license_number"),
            ("drug_recalls", "license_numbers"), ("benefit_items", "license_url")} <= got
    assert ("benefit_items", "price") not in got


def test_first_distinct_values_in_file_order(spark):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(["b", None, "a", "b", "c", "d", "e", "f"])],
                               "v string, src_line bigint")
    got = [r["value"] for r in PR.profile_sample_values({"t": df}).orderBy("ordinal").collect()]
    assert got == ["b", "a", "c", "d", "e"]


def test_overlap_matrix_and_best_pair(spark):
    left = spark.createDataFrame([(" A1", "x", 0), ("A2", "y", 1), ("A2", "", 2)], "code string, other string, src_line bigint")
    right = spark.createDataFrame([("A1 ", "A2", 0), ("zz", "x", 1)], "c1 string, c2 string, src_line bigint")
    m = {(r["left_column"], r["right_column"]): r["shared"] for r in PR.column_overlap_matrix(left, right).collect()}
    assert m == {("code", "c1"): 1, ("code", "c2"): 1, ("other", "c1"): 0, ("other", "c2"): 1}
    best = PR.best_join_pair(PR.column_overlap_matrix(left, right)).collect()
    assert [(b["left_column"], b["right_column"], b["shared"]) for b in best] == [("code", "c1", 1)]


def test_overlap_looks_at_each_cell_once(spark):
    # made-up cells: the same value with and without white space around it, blanks on both sides, nulls
    left = spark.createDataFrame([("A1", None, 0), (" A1", " ", 1), ("A1\t", "", 1), ("", None, 2)], "code string, other string, src_line bigint")
    right = spark.createDataFrame([("A1", None, 0), ("A1 ", "\u3000", 1), (" ", "a1", 2)], "c1 string, c2 string, src_line bigint")
    matrix = PR.column_overlap_matrix(left, right)
    assert {(r["left_column"], r["right_column"]): r["shared"] for r in matrix.collect()} == {("code", "c1"): 1, ("code", "c2"): 0, ("other", "c1"): 0, ("other", "c2"): 0}
    filters = [x for x in matrix._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not any("trim(" in x for x in filters)


def test_rows_mentioning_ids_equals_brute_force(spark):
    rnd = random.Random(3)
    # Made-up license rows with digit-bearing text in several columns.
    rows = []
    for i in range(200):
        a = "".join(rnd.choice("0123456789x-") for _ in range(rnd.randint(0, 14)))
        b = rnd.choice(["", None, "id=" + str(rnd.randint(0, 99999)).zfill(6)])
        rows.append((a, b, i))
    lic = spark.createDataFrame(rows, "a string, b string, src_line bigint")
    ids = ["0012", "345", "000", "7", "09999"]
    idf = spark.createDataFrame([(x,) for x in ids], "license_id string")
    got = {r["src_line"]: r["matched_ids"] for r in PR.rows_mentioning_ids(lic, idf, PR.variant_lengths(idf)).collect()}
    want = {}
    for a, b, i in rows:
        n = 0
        for x in ids:
            forms = {x, x.lstrip("0")} - {""}
            if any(f in (a or "") or f in (b or "") for f in forms):
                n += 1
        if n:
            want[i] = n
    assert got == want


def test_detect_id_url_columns_equals_brute_force(spark):
    rnd = random.Random(5)
    # Made-up cells: blanks, nulls, links with the marker in any case, plain text.
    pool = [None, "", "  ", "x", "https://x.example/?licId=1", "see LICID=2", "licid", "a\tb"]
    rows = [tuple(rnd.choice(pool) for _ in range(4)) + (i // 3 * 3 if i % 7 else i,) for i in range(60)]
    # Rows that share a src_line are copies of one another.
    by_line = {}
    rows = [by_line.setdefault(r[-1], r) for r in rows]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, src_line bigint")
    for limit in (1, 3, 10, 100):
        got = {r["column_name"] for r in PR.detect_id_url_columns({"t": df}, limit=limit).collect()}
        want = set()
        for j, name in enumerate("abcd"):
            firsts = [r[j] for r in sorted(rows, key=lambda r: r[-1]) if r[j] is not None and r[j].strip()][:limit]
            if any("licid=" in v.lower() for v in firsts):
                want.add(name)
        assert got == want, limit


def test_harvest_ids(spark):
    df = spark.createDataFrame([("https://x.example/?LicId=0123&licId=999", 0), ("none", 1), ("a licid=0123", 2)],
                               "u string, src_line bigint")
    got = {r["license_id"]: r["cells"] for r in PR.harvest_license_ids(df, ["u"]).collect()}
    assert got == {"0123": 2}


def test_extract_decoding(spark):
    # Made-up CSV content in several encodings, one of them corrupt.
    text = "藥品代碼,中文品名\r\nA1,\"甲,\n乙\"\r\nA2,\r\n"
    files = [("a.csv", "items", text.encode("cp950")), ("b.csv", "items", ("﻿" + text).encode("utf-8")),
             ("c.csv", "items", b"\xff\xfe\xfa\x00\x81")]
    df = spark.createDataFrame(files, "file_name string, dataset string, content binary")
    dec = {r["file_name"]: r for r in EX.extract_decoding(df).collect()}
    assert (dec["a.csv"]["encoding"], dec["a.csv"]["record_count"]) == ("cp950", 2)
    assert (dec["b.csv"]["encoding"], dec["b.csv"]["record_count"]) == ("utf-8-sig", 2)
    assert dec["c.csv"]["status"] == "error" and dec["c.csv"]["encoding"] is None
    prof = {(r["file_name"], r["column_name"]): r for r in EX.source_profile(df).collect()}
    assert prof[("b.csv", "藥品代碼")]["missing_ratio"] == 0.0
    assert prof[("b.csv", "中文品名")]["missing_ratio"] == 0.5
    assert prof[("b.csv", "中文品名")]["status"] == "profiled"
    assert prof[("c.csv", None)]["status"] == "error"


def test_extract_records_land_in_source_shape(spark):
    # Made-up recall extract: cp950, a quoted field spanning lines, a short
    # record, an empty field and a repeated header name.
    text = "回收分級,文號,日期,產品,許可證字號,原因,原因\r\n1,A-1,2024/01/02,\"甲\n乙\",衛署藥製字第000001號,x,y\r\n2,A-2\r\n,A-3,2024/3/4,丙,,z,\r\n"
    files = [("r.csv", "recalls", text.encode("cp950")), ("bad.csv", "recalls", b"\xff\xfe\xfa\x00\x81")]
    df = spark.createDataFrame(files, "file_name string, dataset string, content binary")
    rec = EX.extract_records(df)
    assert {r["file_name"] for r in rec.collect()} == {"r.csv"}
    land = {r["record_no"]: r for r in EX.landed_table(rec, "recalls").collect()}
    assert sorted(land) == [1, 2, 3]
    assert land[1]["product"] == "甲\n乙" and land[1]["license_numbers"] == "衛署藥製字第000001號"
    assert land[1]["reason"] == "x" and land[1]["lot_numbers"] is None
    assert land[2]["notice_no"] == "A-2" and land[2]["notice_date"] is None
    assert land[3]["recall_level"] is None and land[3]["notice_date"] == "2024/3/4"
    keys = rec.where("record_no = 1").first()["record"]
    assert keys["原因.1"] == "y"


def test_landed_extracts_are_source_rows(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from shortfall.sources.raw import EXTRACTS, read_source

    d = os.path.join(data_dir, "sf0.01")
    rec = EX.extract_records(read_source(spark, d, EXTRACTS))
    for dataset, table in EX.DATASET_TABLES.items():
        land = EX.landed_table(rec, dataset).drop("file_name", "record_no")
        # An extract's empty field reads as null; the tables may hold "" there.
        src = read_source(spark, d, table).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in land.columns])
        assert land.exceptAll(src).count() == 0, dataset


def test_long_fields_and_wide_records_are_kept(spark):
    # invented file: one field beyond the CSV reader's usual limit, one record with a field too many
    content = ("a,b\n" + "x" * 200_000 + ",1\n2,3,4\n").encode()
    df = spark.createDataFrame([("f/1.csv", "other", content)], "file_name string, dataset string, content binary")
    got = {r["record_no"]: r["record"] for r in EX.extract_records(df).collect()}
    assert len(got[1]["a"]) == 200_000 and got[2] == {"a": "2", "b": "3", "extra_1": "4"}


def test_number_filter_grows_with_the_ids(spark):
    from shortfall.functions import scans

    ids = spark.range(10_000_000, 11_000_000).selectExpr("cast(id as string) as variant")
    passing = scans.number_filter(ids)
    rows = spark.range(10_990_000, 11_010_000).selectExpr("id as src_line", "cast(id as string) as text")
    found = {r.src_line for r in scans.numbers_within(rows, ["text"], [8], passing).collect()}
    assert set(range(10_990_000, 11_000_000)) <= found
    assert len(found) < 10_000 + 600
