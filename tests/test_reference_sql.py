"""Each job with reference SQL returns exactly what the SQL returns, on the
regular tables and on the small copy with nulls, repeated rows and keys."""

import math
import os

import duckdb
import pytest

from shortfall.operators.reference_sql import REFERENCE_SQL
from shortfall.plans import jobs

TABLES = ("benefit_items", "drug_licenses", "benefit_claims", "drug_recalls", "external_signals")
FOLDERS = ("sf0.01", "odd")


def _rows(rows):
    """Sorted by everything but doubles, whose last digits depend on the order of sums."""
    exact = lambda r: [v for v in r if not isinstance(v, float)]
    return sorted(map(tuple, rows), key=lambda r: (repr(exact(r)), [v for v in r if isinstance(v, float)]))


def _alike(a, b):
    return len(a) == len(b) and all(x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


@pytest.fixture(scope="module")
def ducks(data_dir):
    cons = {}
    for folder in FOLDERS:
        d = os.path.join(data_dir, folder)
        if not os.path.isdir(d):
            continue
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t)}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, ducks, folder, name):
    if folder not in ducks:
        pytest.skip(f"no {folder} tables")
    want = _rows(ducks[folder].sql(REFERENCE_SQL[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, os.path.join(data_dir, folder)).collect())
    assert len(got) == len(want)
    assert [(w, g) for w, g in zip(want, got) if not _alike(w, g)] == []
