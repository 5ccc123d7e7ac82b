import os

from pyspark.sql import functions as F

from shortfall.operators import master as M
from shortfall.plans import refresh as RF
from shortfall.plans.incremental import upsert_master
from shortfall.plans.pipeline import Pipeline, Sources
from shortfall.sources import csvio
from shortfall.sources.buckets import BucketedTables
from shortfall.sources.tables import is_complete, read_optional_table, read_table
from tests.helpers import table


def test_optional_table(spark, tmp_dir):
    schema = "k string, a double, b double"
    assert read_optional_table(spark, os.path.join(tmp_dir, "absent"), schema).count() == 0
    path = os.path.join(tmp_dir, "t")
    spark.createDataFrame([("x", "1.5", 7)], "k string, a string, extra int").write.parquet(path)
    rows = read_optional_table(spark, path, schema).collect()
    assert [tuple(r) for r in rows] == [("x", 1.5, None)]
    partial = os.path.join(tmp_dir, "partial")
    spark.createDataFrame([("x",)], "k string").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert not is_complete(spark, partial)
    assert read_optional_table(spark, partial, schema).count() == 0


def test_csv_round_trip_keeps_spaces_quotes_and_newlines(spark, tmp_dir):
    # Made-up item rows with awkward text.
    items = table(spark, "benefit_items", [
        {"drug_code": " A1 ", "composition": 'a "quoted", value', "license_url": "line1\nline2"},
        {"drug_code": "B2", "composition": "  lead and trail  ", "license_url": None},
    ])
    path = os.path.join(tmp_dir, "csv")
    csvio.write_source_csv(items, path, "benefit_items")
    back = csvio.read_source_csv_back(spark, path, "benefit_items")
    cols = ["src_line", "drug_code", "composition", "license_url"]
    norm = lambda rows: sorted(tuple(v if v != "" else None for v in r) for r in rows)
    assert norm(back.select(*cols).collect()) == norm(items.select(*cols).collect())
    header = spark.read.text(path).where(F.col("value").contains("藥品代號")).count()
    assert header >= 1


def test_refresh_rerun_is_identical(spark, data_dir, tmp_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(tmp_dir, "refresh")
    first = {r["table_name"]: r["row_count"] for r in RF.refresh(src, out).collect()}
    scores1 = read_table(spark, RF.table_path(out, "scores")).collect()
    second = {r["table_name"]: r["row_count"] for r in RF.refresh(src, out).collect()}
    scores2 = read_table(spark, RF.table_path(out, "scores")).collect()
    assert first == second and set(first) == {"master", "supply", "demand", "recall", "scores"}
    assert sorted(map(tuple, scores1)) == sorted(map(tuple, scores2))
    direct = Pipeline(src).scores.collect()
    assert sorted(map(tuple, direct)) == sorted(map(tuple, scores1))


def test_incremental_master_matches_rebuild(spark, data_dir, tmp_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    full = M.product_master(src.items, src.licenses)
    cut_i, cut_l = 700, 15
    batches = [
        (src.items.where(F.col("src_line") < cut_i), src.licenses.where(F.col("src_line") < cut_l)),
        (src.items.where(F.col("src_line") >= cut_i), src.licenses.where(F.col("src_line") >= cut_l)),
    ]
    state = os.path.join(tmp_dir, "state")
    # A first run that stops after one batch, then a restart with both.
    upsert_master(spark, state, batches[:1])
    got = upsert_master(spark, state, batches)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    again = upsert_master(spark, state, batches)
    assert again.count() == full.count()


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_dir):
    # Made-up records: four products, two of them linked to the same license.
    item = lambda code, line, **kw: {"drug_code": code, "composition": f"{code} 1MG", "valid_from": "1100101", "valid_to": "9991231", "src_line": line} | kw
    url = "http://x?licId=01012345"
    first = [item("A", 0, license_url=url), item("B", 1, license_url=url), item("C", 2), item("D", 3)]
    later = [item("C", 4, valid_from="1120101", composition="C 2MG")]
    license_rows = [{"license_number": "第012345號", "src_line": 9}, {"license_number": "第912345號", "src_line": 1}]
    items, licenses = (lambda rows: table(spark, "benefit_items", rows)), (lambda rows: table(spark, "drug_licenses", rows))
    batches = [(items(first), licenses(license_rows[:1])), (items(later), licenses([])), (items([]), licenses(license_rows[1:])), (items([]), licenses([]))]
    state, seen = os.path.join(tmp_dir, "state"), []
    for n in range(1, 5):
        got = upsert_master(spark, state, batches[:n], buckets=1000)
        seen.append(BucketedTables(spark, state).folders["master"])
    full = M.product_master(items(first + later), licenses(license_rows))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    changed = [sum(a[b] != c[b] for b in a) for a, c in zip(seen, seen[1:])]
    assert len(seen[0]) == 4 and changed == [1, 2, 0]

    # an update that stops before its commit leaves the state as it was
    stopped = BucketedTables(spark, state)
    stopped.write("master", stopped.read("master").where("drug_code = 'A'").withColumn("strength", F.lit("?")), "drug_code")
    assert sorted(map(tuple, upsert_master(spark, state, batches).collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_command_line_runs_a_job(spark, data_dir, tmp_dir):
    import os

    from shortfall.__main__ import job_names, main

    names = job_names()
    assert "risk_scores" in names and "product_master" in names and "extract_records" in names
    out = os.path.join(tmp_dir, "scores")
    assert main(["supply_features", os.path.join(data_dir, "sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
