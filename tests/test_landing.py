"""Raw extract files against the tables that they hold. All records are made up."""

import csv
import io
import random

import pytest

from shortfall.plans.pipeline import Pipeline, Sources
from shortfall.session import stage_table
from shortfall.sources import extracts as EX
from shortfall.sources import landing as LA
from shortfall.sources.raw import HEADERS
from tests.helpers import table

ITEMS = [{"drug_code": f"A{i}", "composition": f"錠 {i % 4}MG", "dosage_form": "錠劑" if i % 3 else None, "valid_from": "1100101", "valid_to": "9991231",
          "license_url": f"http://x?licId=0101{i % 5:04d}"} for i in range(12)]
# the same code again: of equal periods the record that comes first is current
ITEMS.append(ITEMS[0] | {"composition": "錠 9MG"})
LICENSES = [{"license_number": f"衛署第01{i:04d}號", "expiry_date": "2027/1/1", "manufacturer_name": f"廠 \"{i}\"\n二", "manufacturer_country": "TW"} for i in range(4)]
CLAIMS = [{"claim_year": "114", "drug_code": f"A{i}", "bundled_qty_total": str(i)} for i in (1, 2, 2, 3)]
RECALLS = [{"recall_level": "1", "notice_no": "N", "notice_date": "2026/5/1", "product": "p", "license_numbers": "衛署第010001號"}]
DATASETS = {"items": ITEMS, "licenses": LICENSES, "claims": CLAIMS, "recalls": RECALLS}


def written(dataset, rows, encoding, columns=None):
    headers = [h for h in HEADERS[EX.DATASET_TABLES[dataset]] if columns is None or h[0] in columns]
    out = io.StringIO()
    w = csv.writer(out)
    w.writerow([zh for _, zh in headers])
    w.writerows([[r.get(en) or "" for en, _ in headers] for r in rows])
    return out.getvalue().encode(encoding)


def files(spark, parts):
    return spark.createDataFrame(parts, "file_name string, dataset string, content binary").repartition(3)


@pytest.fixture(scope="module")
def parts():
    """Every dataset in files of two records, in several encodings, listed in no order, and one that nothing decodes."""
    out = [(f"{d}_{i:03d}.csv", d, written(d, rows[i : i + 2], ("utf-8-sig", "cp950", "utf-8")[i % 3])) for d, rows in DATASETS.items() for i in range(0, len(rows), 2)]
    random.Random(1).shuffle(out)
    return out + [("items_999.csv", "items", b"\xff\xfe\xff\xff")]


def source(spark, dataset):
    return table(spark, EX.DATASET_TABLES[dataset], DATASETS[dataset])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_landed_files_equal_their_tables(spark, parts):
    landed = Sources.land(files(spark, parts))
    for dataset, df in zip(DATASETS, (landed.items, landed.licenses, landed.claims, landed.recalls)):
        want = source(spark, dataset)
        assert rows(df.select(*want.columns)) == rows(want)
    whole = Sources(*(source(spark, d) for d in DATASETS))
    assert rows(Pipeline(landed).scores) == rows(Pipeline(whole).scores)


def test_records_are_numbered_by_file_name(spark):
    r = random.Random(4)
    counts = {f"f{i:04d}": r.choice([0, 1, 7, 300]) for i in range(500)}
    given = list(counts.items())
    r.shuffle(given)
    got = {x.file_name: x.first_line for x in LA.file_offsets(spark.createDataFrame(given, "file_name string, record_count long").repartition(5)).collect()}
    total = 0
    for name, n in sorted(counts.items()):
        assert got[name] == total
        total += n


def test_absent_datasets(spark, parts):
    only = lambda *names: Pipeline(Sources.land(files(spark, [p for p in parts if p[1] in names])))
    scores = only("items", "licenses").scores.collect()
    assert scores and all(s.demand_score == s.recall_score == 0 and s.total_risk_score == s.supply_score for s in scores)
    assert not only("items").master.where("matched_license").count() and only("items").scores.count()
    assert only("licenses", "claims").scores.count() == 0


def test_claims_without_a_required_column_are_refused(spark, parts):
    bad = [p for p in parts if p[1] != "claims"] + [("claims_0.csv", "claims", written("claims", CLAIMS, "utf-8", ("claim_year", "bundled_qty_total")))]
    with pytest.raises(ValueError, match="drug_code"):
        Pipeline(Sources.land(files(spark, bad))).scores


def test_drift_counts_changed_widened_and_cut_records(spark, parts):
    tables = {d: source(spark, d) for d in DATASETS}
    changed = written("claims", [CLAIMS[0], CLAIMS[1] | {"bundled_qty_total": "2 "}], "cp950")
    lines = written("claims", CLAIMS[:3], "utf-8").splitlines(keepends=True)
    lines[1] = lines[1].rstrip() + b",more\r\n"  # a field beyond the header
    lines[2] = b",".join(lines[2].split(b",")[:2]) + b"\r\n"  # cut after the code, so its quantity is missing
    given = parts + [("claims_x.csv", "claims", changed), ("claims_y.csv", "claims", b"".join(lines)), ("notes.csv", "notes", b"a,b\r\n1,2\r\n"), ("lost.csv", "lost", b"\xff\xff")]
    extracts = files(spark, given)
    found = stage_table(LA.unmatched_records(extracts, EX.extract_decoding(extracts), tables), "found")
    assert {r.file_name: r.unmatched_records for r in found.where("unmatched_records > 0").collect()} == {"claims_x.csv": 1, "claims_y.csv": 2, "notes.csv": 1}
    got = {r.dataset: tuple(r)[1:] for r in LA.drift(found, extracts).collect()}
    assert got == {"items": (7, 13, 0, 0), "licenses": (2, 4, 0, 0), "claims": (4, 9, 3, 2), "recalls": (1, 1, 0, 0), "notes": (1, 1, 1, 1), "lost": (0, 0, 0, 0)}
