import os

from pyspark.sql import functions as F

from shortfall.operators import history as H
from shortfall.plans.pipeline import Pipeline


def test_quarter_ends():
    assert H.quarter_ends("2026-06-30", 4) == ["2025-09-30", "2025-12-31", "2026-03-31", "2026-06-30"]
    assert H.quarter_ends("2024-03-31", 2) == ["2023-12-31", "2024-03-31"]
    assert H.quarter_ends("2026-05-15", 3) == ["2025-12-31", "2026-03-31", "2026-05-15"]
    assert H.quarter_ends("2026-01-01", 2) == ["2025-12-31", "2026-01-01"]
    assert H.quarter_ends("2026-06-30", 8)[0] == "2024-09-30"


def test_history_equals_single_date_scores(spark, data_dir):
    p = Pipeline.load(spark, os.path.join(data_dir, "sf0.01"))
    dates = ["2024-12-31", "2026-06-30"]
    hist = H.score_history(p.linked_master, p.demand, p.matched_recalls, dates, p.cfg)
    cols = ["shortage_group_key", "supply_score", "demand_score", "recall_score", "total_risk_score", "risk_level"]
    for d in dates:
        got = hist.where(F.col("as_of_date") == F.to_date(F.lit(d))).select(*cols)
        want = p.at(d).scores.select(*cols)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
