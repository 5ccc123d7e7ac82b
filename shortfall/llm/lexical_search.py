"""Ranked search by words over an index in strata of equal length.

What a word adds to a document's score depends on how often it occurs there and
on the document's length, rounded to a normaliser. Documents of one normaliser
form a stratum, whose postings are kept by word and number of occurrences: the
word's impact is then computed once for all documents that share both. A
stratum's largest impacts bound the score of all its documents, so an item's
strata are visited from the highest bound down, until no later one can still
enter its list. The result is exact.

A task holds a range of normalisers; a crowded stratum spreads over several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.llm.textscan import slices, text_bytes, words
from shortfall.llm.workers import map_batches
from shortfall.session import stage_table

QUERY_TERMS = 100_000  # terms of the items that one pass over the index answers
BLOCK_DOCS = 20_000  # documents whose postings a task holds at once
FIXED_PART, LENGTH_PART = 10, 90  # percent of the normaliser

# Terms are runs of digits, Latin letters and everything beyond ASCII; A-Z count as a-z.
_FOLD = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _FOLD[_first : _last + 1] = np.arange(_first, _last + 1)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and 64-bit key of every term, in order."""
    data, at = text_bytes(texts)
    found = words(_FOLD[data], at)
    return found.doc, found.key.view(np.int64)


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``, each term once; rows with one id are one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, key = terms(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(row)), pa.array(key)], ["item_id", "term"])

    return items.select("item_id", "text").transform(map_batches, run, f"item_id {dict(items.dtypes)['item_id']}, term long").distinct()


def term_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts`` for documents with a term: all their terms, and how often each of the ``wanted`` ones (sorted keys) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, key = terms(part.column("text"))
            place = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
            there = wanted[place] == key
            cell, count = np.unique(doc[there] * len(wanted) + place[there], return_counts=True)
            edge = pa.array(np.searchsorted(cell, np.arange(part.num_rows + 1) * len(wanted)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edge, pa.array(x.astype(np.int32))) for x in (cell % len(wanted), count)]
            rows = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.bincount(doc, minlength=part.num_rows)), *lists], ["doc_id", "n", "terms", "counts"])
            yield rows.filter(pa.compute.greater(rows.column("n"), 0))

    return docs.select("doc_id", "text").transform(map_batches, run, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Items:
    """Items as runs of term places, with the terms' weights."""

    ids: pa.Array
    start: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def __post_init__(self) -> None:
        self.owner = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        by_term = np.argsort(self.term, kind="stable")
        self.asking = self.owner[by_term]  # items by the term that they ask for
        self.asked = np.searchsorted(self.term[by_term], np.arange(len(self.weight) + 1))


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start[i]:end[i]``, one after another."""
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Strata:
    """The postings of a block of documents, by normaliser, term and number of occurrences."""

    def __init__(self, norm: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray, items: Items) -> None:
        self.items, terms = items, len(items.weight)
        self.norm, stratum = np.unique(norm, return_inverse=True)
        order = np.lexsort((count, term, stratum[doc]))
        self.doc = doc[order]
        cell, count = stratum[doc[order]] * terms + term[order], count[order]
        self.run = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (count[1:] != count[:-1])))
        cell, count = cell[self.run], count[self.run].astype(np.int64)
        self.impact = items.weight[cell % terms] * (1_000_000_000 * count // (1000 * count + 8 * self.norm[cell // terms]))
        self.run = np.append(self.run, len(self.doc))
        self.first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        self.cell = cell[self.first]
        self.first = np.append(self.first, len(cell))

    def bounds(self) -> np.ndarray:
        """For each item and stratum, a score that no document of the stratum exceeds."""
        most = self.impact[self.first[1:] - 1]  # the impact grows with the occurrences
        stratum, term = np.divmod(self.cell, len(self.items.weight))
        start, end = self.items.asked[term], self.items.asked[term + 1]
        out = np.zeros((len(self.items.start) - 1, len(self.norm)), np.int64)
        np.add.at(out, (self.items.asking[_ranges(start, end)], np.repeat(stratum, end - start)), np.repeat(most, end - start))
        return out

    def scores(self, item: int, stratum: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a stratum that hold a term of the item, and their scores."""
        asked = self.items.term[self.items.start[item] : self.items.start[item + 1]] + stratum * len(self.items.weight)
        place = np.minimum(np.searchsorted(self.cell, asked), len(self.cell) - 1)
        place = place[self.cell[place] == asked]
        run = _ranges(self.first[place], self.first[place + 1])
        doc, where = np.unique(self.doc[_ranges(self.run[run], self.run[run + 1])], return_inverse=True)
        score = np.zeros(len(doc), np.int64)
        np.add.at(score, where, np.repeat(self.impact[run], self.run[run + 1] - self.run[run]))
        return doc, score


def best_documents(index: DataFrame, items: Items, k: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's ``k`` best documents for every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(items.start) - 1
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(a, BLOCK_DOCS)
                ids, norm, found, counts = (part.column(c) for c in ("doc_id", "norm", "terms", "counts"))
                doc = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(found).to_numpy())
                if not len(doc):
                    continue
                ids = ids.to_numpy()
                strata = Strata(norm.to_numpy(), doc, found.flatten().to_numpy(), counts.flatten().to_numpy(), items)
                bounds = strata.bounds()
                for item in range(n):
                    for stratum in np.argsort(-bounds[item], kind="stable").tolist():
                        held, scores = best[item]
                        least = scores[-1] if len(scores) == k else 1
                        if bounds[item, stratum] < least:
                            break
                        near, score = strata.scores(item, stratum)
                        good = score >= least
                        held, scores = np.append(held, ids[near[good]]), np.append(scores, score[good])
                        order = np.lexsort((held, -scores))[:k]
                        best[item] = held[order], scores[order]
        owner = np.repeat(np.arange(n), [len(held) for held, _ in best])
        if len(owner):
            yield pa.RecordBatch.from_arrays([items.ids.take(pa.array(owner)), *(pa.array(np.concatenate(x)) for x in zip(*best))], ["item_id", "doc_id", "score"])

    return map_batches(index, run, f"item_id {_type(items)}, doc_id long, score long")


def _type(items: Items) -> str:
    from pyspark.sql.pandas.types import from_arrow_type

    return from_arrow_type(items.ids.type).simpleString()


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best.

    ``docs`` has ``doc_id`` (a long) and ``text``, ``items`` has ``item_id`` and
    ``text``. Equal scores go by ``doc_id``; documents that score 0 aren't listed, so
    an item may have fewer than ``k``, or none. Null and empty texts match nothing.
    Rows with one ``item_id`` are one item. Repeated documents are each listed. A
    document without an id counts in the statistics and is never listed.
    """
    spark = docs.sparkSession
    asked = stage_table(item_terms(items), "item-terms")
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    out = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow().combine_chunks()
        if not rows.num_rows and (out is not None or block < blocks - 1):
            continue
        found = _search_block(docs, rows, k)
        out = found if out is None else out.union(found)
    return out


def _search_block(docs: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    ids, term = rows.column("item_id").combine_chunks(), rows.column("term").to_numpy()
    wanted, place = np.unique(term, return_inverse=True)
    coded = ids.dictionary_encode(null_encoding="encode")
    start = np.searchsorted(coded.indices.to_numpy(), np.arange(len(coded.dictionary) + 1))
    counts = stage_table(term_counts(docs, wanted if len(wanted) else np.zeros(1, np.int64)), "term-counts")
    total = counts.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    held = np.zeros(len(wanted), np.int64)
    for term_place, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pandas().itertuples(index=False):
        if term_place < len(held):
            held[term_place] = n
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    norm = F.lit(FIXED_PART) + F.expr(f"({LENGTH_PART} * n * {total.docs}L) div {total.terms or 1}L")
    index = counts.where("doc_id is not null and size(terms) > 0").select("doc_id", norm.alias("norm"), "terms", "counts")
    index = index.repartitionByRange("norm", "doc_id").sortWithinPartitions("norm")
    found = best_documents(index, Items(coded.dictionary, start, place.astype(np.int64), weight), k)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by their words."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
