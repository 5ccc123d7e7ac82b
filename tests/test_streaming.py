import os

from shortfall.operators import recalls as R
from shortfall.plans.pipeline import Sources
from shortfall.streaming import jobs as SJ
from shortfall.operators import demand as D


def _stage(df, path):
    df.write.mode("overwrite").parquet(path)


def test_recall_stream_survives_restart(spark, data_dir, tmp_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    from shortfall.operators import master as M
    master = M.product_master(src.items, src.licenses).cache()
    inp, sink, ckpt = (os.path.join(tmp_dir, x) for x in ("in", "sink", "ckpt"))
    stream = lambda: spark.readStream.schema(src.recalls.schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(inp, "*", "*.parquet"))
    _stage(src.recalls.where("src_line < 10"), os.path.join(inp, "p0"))
    SJ.stream_recall_features(spark, stream(), master, "2026-06-30", sink, ckpt)
    _stage(src.recalls.where("src_line >= 10"), os.path.join(inp, "p1"))
    got = SJ.stream_recall_features(spark, stream(), master, "2026-06-30", sink, ckpt)
    want = R.recall_features(src.recalls, master, "2026-06-30")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_claims_stream_matches_batch(spark, data_dir, tmp_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    from shortfall.operators import master as M
    master = M.product_master(src.items, src.licenses).cache()
    inp, sink, ckpt = (os.path.join(tmp_dir, x) for x in ("in", "sink", "ckpt"))
    _stage(src.claims.where("src_line % 2 = 0"), os.path.join(inp, "p0"))
    _stage(src.claims.where("src_line % 2 = 1"), os.path.join(inp, "p1"))
    stream = spark.readStream.schema(src.claims.schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(inp, "*", "*.parquet"))
    got = SJ.stream_annual_demand(spark, stream, master, sink, ckpt)
    want = D.annual_group_demand_table(D.linked_claims(src.claims, master))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_claims_are_linked_once_and_not_per_batch(spark):
    claims = spark.createDataFrame([(1, "113", "A", "2"), (2, "113", "A", "3"), (3, "113", "B", "4")], "src_line long, claim_year string, drug_code string, qty_total string")
    sums = {(r.claim_year, r.drug_code): float(r.qty) for r in SJ.claim_partials(claims).collect()}
    assert sums == {(113, "A"): 5.0, (113, "B"): 4.0}


def test_recalls_are_summed_before_they_meet_the_master(spark):
    """Made-up lines: equal key lists, one that names a group twice, and lines with a name only."""
    rows = [(i, "1", "2026/01/05", "x", "第000001號、第000002號") for i in range(50)]
    rows += [(50 + i, "2", "2025/01/05", "x", "第000002號、第000001號") for i in range(50)]
    rows += [(100, "2", "2026/02/01", "B", None), (101, "2", "bad date", "B", None), (102, "2", "2026/02/01", None, None)]
    recalls = spark.createDataFrame(rows, "src_line long, recall_level string, notice_date string, product string, license_numbers string")
    columns = "license_no string, product_name string, shortage_group_key string"
    master = spark.createDataFrame([("第000001號", "A", "g1"), ("第000002號", "A", "g1"), ("第000002號", "B", "g2"), (None, "C", "g3")], columns)
    sums = R.recalls_by_match(recalls, "2026-06-30")
    assert sorted((r["keys"], r.match_name, r.c12, r.c24) for r in sums.collect()) == [([], "B", 1, 1), (["00001", "00002"], None, 50, 100)]
    got = {r[0]: tuple(r)[1:3] for r in R.matched_sums(sums, master).groupBy("shortage_group_key").sum("c12", "c24").collect()}
    assert got == {r[0]: tuple(r)[1:3] for r in R.recall_features(recalls, master, "2026-06-30").collect() if r.match_confidence != "none"} == {"g1": (50, 100), "g2": (51, 101)}
