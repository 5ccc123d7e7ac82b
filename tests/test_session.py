from shortfall.session import stage_table


def test_stage_table_reads_back_the_rows_from_files(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice").where("twice > 10")
    staged = stage_table(df, "test")
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, df.collect()))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "Range" not in plan
