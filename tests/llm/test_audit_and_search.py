"""The filter audit, BPE by ranks and ranked search against plain Python and tiktoken. All texts are made up."""

import base64
import collections
import itertools
import math
import os
import random
import re

import pytest
import tiktoken

from shortfall.llm import filter_audit, lexical_search, rank_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, source string, part string, fails string, n long, norm string, ids string"  # columns named like results


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, None, "x", 1, "y", "z") for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(11)
    words = ["the", "river", "Naïve", "THE", "a1", "河川", "$5", "x_y", "it's", "grün"]
    prose = lambda n: r.choice([" ", "\n"]).join(r.choice(words) if r.random() < 0.6 else "".join(r.choice("abcde") for _ in range(4)) for _ in range(n))
    out = [(0, None, "s1"), (1, "", None), (2, " \t\n", ""), (3, "the", "s1"), (4, prose(6000), "s2")]
    out += [(i, prose(r.choice([3, 45, 60, 200])), r.choice(["s1", "s1", "s2", None])) for i in range(5, 70)]
    out += [(100 + i, out[r.choice([0, 1, 7, 7, 7, 8, 9])][1], r.choice(["s1", "s2", None])) for i in range(40)]
    out += [out[7], out[7], (None, out[7][1], "s1"), (None, None, "s2")]
    return out


def fails(text):
    words = WORD.findall(text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return {k for k, v in tests.items() if v}


def test_filter_orders_equal_running_each_order(spark, rows):
    labels = [(i, i % 3 and 1, int(i % 5 == 0)) for i in range(0, 140, 2)] + [(6, 0, 1), (7, None, None), (7, 1, 0), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    docs = [(i, s or "", fails(t or "") | ({"E"} if i is not None and first[t or ""] < i else set())) for i, t, s in rows]
    want, removed = {}, collections.Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        left = dict(enumerate(docs))
        for step, f in enumerate(order, 1):
            gone = {k: d for k, d in left.items() if f in d[2]}
            left = {k: d for k, d in left.items() if k not in gone}
            for part in {"", "s1", "s2"}:
                here = [d for d in gone.values() if d[1] == part]
                fail = [d for d in docs if d[1] == part and f in d[2]]
                want[part, order, step] = (sum(d[1] == part for d in left.values()), len(here), len(fail) - len(here), sum(len(d[2]) == 1 for d in fail),
                                           sum(d[0] in good for d in here), sum(d[0] in toxic for d in here))
                removed[part, f] += len(here)
    got = filter_audit.filter_orders(table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 1800
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.filter_orders(table(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_rank_bpe_equals_the_library_and_reads_back(spark, rows, rank_file, library):
    r = random.Random(2)
    letters = [lambda: chr(r.randrange(32, 127)), lambda: chr(r.randrange(0x250)), lambda: chr(r.randrange(0xD800)), lambda: chr(r.randrange(0xE000, 0x110000)), lambda: r.choice(["aa", " ", "\n", "hah"])]
    odd = ["".join(r.choice(letters)() for _ in range(40)) for _ in range(200)]
    odd += ["=" * 3001, "ha" * 2000, "".join(r.choice("acgt") for _ in range(5000)), "河川湖" * 700, "<|endoftext|> a"]
    given = rows + [(1000 + i, t, None) for i, t in enumerate(odd)]
    coded = rank_bpe.encode(table(spark, given), rank_file)
    want = sorted(((i, library.encode_ordinary(t or "")) for i, t, _ in given), key=repr)
    assert sorted(((x.doc_id, x.ids) for x in coded.collect()), key=repr) == want
    back = sorted(((x.doc_id, bytes(x.data)) for x in rank_bpe.decode(coded, rank_file).collect()), key=repr)
    assert back == sorted(((i, (t or "").encode()) for i, t, _ in given), key=repr)
    assert rank_bpe.decode(rank_bpe.encode(table(spark, []), rank_file), rank_file).count() == 0
    null_ids = spark.createDataFrame([(1, None), (2, []), (3, [60_000, -1])], "doc_id long, ids array<int>")
    assert {x.doc_id: bytes(x.data) for x in rank_bpe.decode(null_ids, rank_file).collect()} == {1: b"", 2: b"", 3: b""}


def best(rows, items, k):
    counts = [(i, collections.Counter(TERM.findall((t or "").translate(FOLD)))) for i, t, _ in rows]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, terms in items.items():
        found = []
        for doc, c in counts:
            norm = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms if t in c)
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("k, query_terms, block", [(10, 100_000, 20_000), (3, 4, 7)])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, k, query_terms, block):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    texts = [(1, "The THE river"), (2, "河川, grün!"), (2, "a1"), (3, None), (4, "?!"), (5, "unheard"), (None, "naïve river"), (6, "the x y it s 5"), (6, "the x y it s 5")]
    items = collections.defaultdict(set)
    for i, t in texts:
        items[i] |= set(TERM.findall((t or "").translate(FOLD)))
    asked = spark.createDataFrame([(i, t, 0) for i, t in texts], "item_id int, text string, score int")
    assert sorted(map(tuple, lexical_search.search(table(spark, rows), asked, k).collect()), key=repr) == best(rows, items, k)
    assert lexical_search.search(table(spark, []), asked, k).count() == 0
    assert lexical_search.search(table(spark, rows), asked.where("item_id > 90"), k).count() == 0
