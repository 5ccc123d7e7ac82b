"""All stages from documents to packed sequences on small tables. All texts are made up."""

import os
import random

import pytest

import corpus_pipeline
from shortfall.llm.packing import pack_documents


def prose(r, n):
    return " ".join("".join(r.choice("abcdeinorst") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(12)
    passage = prose(r, 60)
    text = {i: "\n".join(prose(r, 30) + "." for _ in range(4)) for i in range(0, 80)}  # good documents
    text |= {i: "\n".join(" | ".join(prose(r, 1) for _ in range(15)) for _ in range(4)) for i in range(100, 160)}  # boilerplate
    text |= {200: text[0], 201: text[0] + " more", 202: None, 203: "", 204: "short", 205: text[1] + "\n" + passage, 206: text[2] + "\n" + passage}
    text[207] = prose(r, 60) + "\npassword = Xk93mQpL7vTz\n" + prose(r, 60)  # an invented credential
    text[208] = "\n".join(prose(r, 30) for _ in range(300))  # longer than a sequence
    rows = [(i, t, None, f"s{i % 2}", len(t) if t is not None else None) for i, t in text.items()]
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(i, 0, 0) for i in range(100, 140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    given = docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage_table(stage(spark, docs, folder), "stage")
        assert docs.columns == given.columns
        left[name] = {r.doc_id: r for r in docs.collect()}
    first, near, cut, clean = left.values()
    good = set(range(80))
    assert set(first) == good | {200, 201, 205, 206, 207, 208}  # neither boilerplate nor texts that are too short
    assert set(near) == set(first) - {200, 201}  # of near copies the first stays
    assert docs.count() == len(near)  # of repeated rows one
    assert cut[205].text.count(" ") < near[205].text.count(" ") - 50 and cut[10].text == near[10].text
    assert "Xk93mQpL7vTz" in first[207].text and not any("Xk93mQpL7vTz" in r.text for r in clean.values())
    assert all(r.n_chars == len(r.text) for r in clean.values())
    assert all(clean[i].text == near[i].text for i in good - {1, 2, 3})


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len({r.doc_id for r in packed}) == 84 and max(r.piece for r in packed if r.doc_id == 208) > 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty).count() == 0
