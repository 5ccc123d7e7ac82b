"""Packing documents into token sequences of a fixed length.

Best-two-fit: fill a sequence greedily with the longest pieces that fit, then
try to replace its smallest piece with two unpacked ones that fill the gap more
tightly. Pieces of equal length are interchangeable, so the packing is planned
on the number of pieces of each length, at most ``capacity`` figures however
large the corpus, and one decision serves as many sequences as the counts
allow. The pieces then look up their place by their rank within their length.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.llm.bpe import Vocabulary
from shortfall.llm.textscan import slices
from shortfall.llm.wordtable import WordTable, fold
from shortfall.llm.workers import map_batches
from shortfall.session import stage_table

CAPACITY = 2048


def _tightest_pair(left: np.ndarray, room: int, over: int) -> tuple[int, int] | None:
    """Two lengths still to be had, whose sum is above ``over`` and as near to ``room`` as can be."""
    for total in range(room, max(over, 1), -1):
        a = np.arange(1, total // 2 + 1)
        both = np.flatnonzero((left[a] > (a * 2 == total)) & (left[total - a] > 0))
        if len(both):
            return int(total - a[both[0]]), int(a[both[0]])
    return None


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``counts[n]`` pieces of each length n: (number of sequences, [(length, pieces of it in each)])."""
    left, out = counts.astype(np.int64).copy(), []
    while (there := np.flatnonzero(left)).size:
        gap, take = capacity, {}
        while gap and (fits := there[: np.searchsorted(there, gap, "right")]).size:
            n = int(fits[-1])
            take[n] = min(int(left[n]), gap // n)
            gap -= n * take[n]
            there = fits[:-1]
        if gap:
            smallest = min(take)
            for n, times in take.items():
                left[n] -= times
            if pair := _tightest_pair(left, gap + smallest, smallest):
                take[smallest] -= 1
                for n in pair:
                    take[n] = take.get(n, 0) + 1
                for n in pair:
                    left[n] -= 1
                left[smallest] += 1
            for n, times in take.items():
                left[n] += times
        take = {n: times for n, times in take.items() if times}
        sequences = min(int(left[n]) // times for n, times in take.items())
        for n, times in take.items():
            left[n] -= sequences * times
        out.append((sequences, sorted(take.items(), reverse=True)))
    return out


def _places(steps: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces in each sequence, first sequence, offset), in that order."""
    rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for sequences, take in steps:
        offset = 0
        for n, times in take:
            rows.append((n, used[n], times, sequence, offset))
            used[n] += sequences * times
            offset += n * times
        sequence += sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (both long).

    ``length`` lies between 1 and ``capacity`` for every piece. ``pieces`` has no
    column named like the new ones, ``part`` or ``nth``. No pieces, no rows.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            n = batch.column("length").to_numpy()
            order = np.argsort(n, kind="stable")
            first = np.searchsorted(n[order], n[order], "left")
            nth = np.empty(len(n), np.int64)
            nth[order] = np.arange(len(n)) - first + seen[n[order]]
            seen += np.bincount(n, minlength=capacity + 1)
            more = [pa.array(np.full(len(n), part, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "part", "nth"])

    fields = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    staged = stage_table(pieces.transform(map_batches, number, f"{fields}, part int, nth long"), "pieces")
    by_part = staged.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = _places(plan(counts, capacity), capacity)
    keys = places[:, 0] << 48 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, times, sequence, offset = places[np.searchsorted(keys, n << 48 | rank, "right") - 1].T
            more = [pa.array(sequence + (rank - first) // times), pa.array(offset + (rank - first) % times * n)]
            rest = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *more], [*rest, "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = staged.join(by_part.select("length", "part", before.alias("before")), ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.transform(map_batches, place, f"{fields}, sequence_id long, offset long")


_loaded: dict[str, tuple[Vocabulary, WordTable]] = {}


def _vocabulary(spec: str) -> tuple[Vocabulary, WordTable]:
    """The vocabulary of a tokenizer file's content, read once in each worker process."""
    name = hashlib.sha256(spec.encode()).hexdigest()
    if name not in _loaded:
        v = Vocabulary(spec)
        _loaded[name] = v, WordTable(v.merge_many)
    return _loaded[name]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The token runs to pack: ``doc_id, piece, start, length, ids_crc32``.

    Each whole text is encoded and closed with ``end_id``; only documents above
    ``capacity`` are cut, into runs of that length and one rest. A null or empty
    text is its end alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    end, step = np.array([end_id], "<i4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, known = _vocabulary(spec)
        for part in slices(batches):
            texts = v.encode([t or "" for t in part.column("text").to_pylist()], known, fold)
            rows = [
                (i, n, a // 4, len(ids[a : a + step]) // 4, zlib.crc32(ids[a : a + step]))
                for i, ids in enumerate(x + end for x in texts)
                for n, a in enumerate(range(0, len(ids), step))
            ]
            i, piece, start, length, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(i)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").transform(map_batches, run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of at most ``CAPACITY`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # written first, so that a task never needs a second worker for the next step, which would load the vocabulary too
    return pack(stage_table(token_pieces(docs, path), "token-pieces"))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as the method finds."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
