"""Telling documents of content from boilerplate, line by line.

A linear-chain conditional random field labels the lines of a text: how a line
looks, and what its neighbours are, decide whether it is content or
boilerplate. Viterbi decoding finds the most likely labels. A document stays if
enough of its words stand in content lines, and if simple counts do not rule it
out before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.textscan import grams, mix, slices, span_keys, text_bytes, words
from shortfall.llm.workers import map_batches

TRAIN_DOCS = 3000  # labelled documents that the field is fitted on
TRAIN_LINES = 200  # longer documents are not fitted on
JOINED_DOCS = 3  # documents whose lines make up one sequence to learn from
LEAST_CONTENT = 0.5  # share of words in content lines
LEAST_WORDS = 50
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER, _LOWER = np.isin(np.arange(256), range(65, 91)), np.isin(np.arange(256), range(97, 123))
_DIGIT, _SHOUT = np.isin(np.arange(256), range(48, 58)), np.arange(256) == ord("!")
FEATURES = 9


@dataclass(frozen=True)
class LineField:
    """Weights of the field: each feature's for content, and the cost of labels that follow each other."""

    look: np.ndarray
    follow: np.ndarray

    def decode(self, features: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely label (1: content) of every line. Each text's lines start at ``first``."""
        own = np.stack([np.zeros(len(features)), features @ self.look], axis=1)
        best, back = own.copy(), np.zeros((len(own), 2), np.int8)
        for t in range(1, int(count.max(initial=0))):
            at = first[count > t] + t
            ways = best[at - 1][:, :, None] + self.follow
            back[at] = ways.argmax(axis=1)
            best[at] += ways.max(axis=1)
        label = best.argmax(axis=1)
        for t in range(int(count.max(initial=0)) - 2, -1, -1):
            at = first[count > t + 1] + t
            label[at] = back[at + 1, label[at + 1]]
        return label


def fit_field(features: np.ndarray, first: np.ndarray, count: np.ndarray, labels: np.ndarray, steps: int = 150) -> LineField:
    """Maximum likelihood by gradient steps; ``labels`` has one label for each line. Without lines, all is content."""
    look, follow = np.zeros(FEATURES), np.zeros((2, 2))
    if not len(features) or labels.min() == labels.max():
        look[0] = 1.0 if not len(features) or labels[0] else -1.0
        return LineField(look, follow)
    longest, begins = int(count.max()), first[count > 0]
    pairs = np.setdiff1d(np.arange(len(features)), begins)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[pairs - 1], labels[pairs]), 1)
    theta, speed, size = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    total = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
    for step in range(1, steps + 1):
        look, follow = theta[:FEATURES], theta[FEATURES:].reshape(2, 2)
        own = np.stack([np.zeros(len(features)), features @ look], axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            at = first[count > t] + t
            ahead[at] += total(ahead[at - 1][:, :, None] + follow, 1)
        for t in range(longest - 2, -1, -1):
            at = first[count > t + 1] + t
            behind[at] = total(follow + (own[at + 1] + behind[at + 1])[:, None, :], 2)
        both = ahead + behind
        chance = np.exp(both - total(both, 1)[:, None])
        joint = ahead[pairs - 1][:, :, None] + follow + (own[pairs] + behind[pairs])[:, None, :]
        joint = np.exp(joint - total(joint.reshape(-1, 4), 1)[:, None, None]).sum(axis=0)
        slope = np.append(features.T @ (labels - chance[:, 1]), seen - joint) / len(features) - 1e-4 * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta = theta + 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return LineField(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


@dataclass
class Lines:
    """Counts of the texts of a slice, and their lines that hold a word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    features: np.ndarray
    first: np.ndarray
    count: np.ndarray
    words: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """Count and describe; lines end at ``\\n``, words at a space or ``\\t\\n\\v\\f\\r``."""
    data, at = text_bytes(texts)
    w, n = words(data, at), len(texts)
    sums = lambda mark: np.append(0, np.cumsum(mark))
    per_doc = lambda mark: np.diff(sums(mark)[at])
    letters = sums((data & 0xC0) != 0x80)
    chars = letters[w.end] - letters[w.start]

    # words in windows of three that the text holds twice or more
    doc, gram = grams(w, 3)
    _, same, times = np.unique(mix(gram + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    begin = np.flatnonzero(w.doc[: max(len(w.doc) - 2, 0)] == w.doc[2:])[times[same] > 1] if len(gram) else np.zeros(0, np.int64)
    again = np.zeros(len(w.doc), bool)
    for i in range(3):
        again[begin + i] = True

    # lines with a word: the word's line is the number of line ends before it
    ends = np.flatnonzero(np.append(data == 10, True))
    edges = np.unique(np.concatenate([[0], ends[:-1] + 1, at]))
    line = np.searchsorted(edges, w.start, "right") - 1
    used, own, held = np.unique(line, return_inverse=True, return_counts=True)
    start, end = edges[used], np.append(edges, len(data))[used + 1]
    end = end - ((end > start) & (data[np.maximum(end - 1, 0)] == 10)) if len(used) else end
    owner = np.searchsorted(at, start, "right") - 1
    keys = mix(span_keys(data, start, end) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) if len(used) else np.zeros(0, np.uint64)
    _, first_seen = np.unique(keys, return_index=True)
    repeated = np.ones(len(keys), bool)
    repeated[first_seen] = False

    size = np.maximum(end - start, 1)
    share = lambda table: np.diff(sums(table[data])[np.stack([start, end])], axis=0)[0] / size if len(used) else np.zeros(0)
    distinct = np.unique(np.stack([own.astype(np.uint64), w.key]), axis=1)[0] if len(own) else np.zeros(0, np.uint64)
    spread = np.bincount(distinct.astype(np.int64), minlength=len(used)) / np.maximum(held, 1)
    upper, lower = share(_UPPER), share(_LOWER)
    features = np.stack([
        np.ones(len(used)), np.log1p(held) / 4, np.bincount(own, chars, len(used)) / np.maximum(held, 1) / 8, 10 * share(_SYMBOL),
        upper / np.maximum(upper + lower, 1e-9), 4 * share(_DIGIT), 10 * share(_SHOUT), spread, repeated.astype(float),
    ], axis=1)
    count = np.bincount(owner, minlength=n)
    by_word = lambda weight: np.bincount(w.doc, weight, n).astype(np.int64)
    return Lines(np.bincount(w.doc, minlength=n), by_word(chars), per_doc(_SYMBOL[data]), np.bincount(owner, repeated, n).astype(np.int64),
                 by_word(again), features, np.cumsum(count) - count, count, held)


def fit(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on at most ``TRAIN_DOCS`` documents of ``labels`` (``doc_id, quality``).

    The lines of good documents count as content, those of bad ones as
    boilerplate. A few documents, good and bad by chance, make up each sequence, so
    the field learns how often labels change as well as how lines look. Without
    usable labels everything is content.
    """
    chosen = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(TRAIN_DOCS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = read_lines(part.column("text"))
            rows = [(q, x.features[a : a + n].tobytes()) for q, a, n in zip(part.column("quality").to_pylist(), x.first, x.count) if 0 < n <= TRAIN_LINES]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["quality", "lines"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").transform(map_batches, run, "quality int, lines binary").collect()
    rows.sort(key=lambda r: (zlib.crc32(r.lines), r.lines, r.quality))  # a fixed order that mixes labels
    lines = [np.frombuffer(r.lines).reshape(-1, FEATURES) for r in rows]
    labels = np.repeat([int(r.quality > 0) for r in rows], list(map(len, lines))).astype(np.int64)
    count = np.array([sum(map(len, lines[i : i + JOINED_DOCS])) for i in range(0, len(lines), JOINED_DOCS)], np.int64)
    return fit_field(np.concatenate(lines) if lines else np.zeros((0, FEATURES)), np.cumsum(count) - count, count, labels)


def _verdict(x: Lines, field: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in content lines, whether the counts rule the text out, whether it stays."""
    label = field.decode(x.features, x.first, x.count)
    content = np.bincount(np.repeat(np.arange(len(x.count)), x.count), x.words * label, len(x.count)).astype(np.int64)
    failed = (x.n_words < LEAST_WORDS) | (100 * x.n_repeat_words > 50 * x.n_words)
    return content, failed, ~failed & (content >= LEAST_CONTENT * x.n_words)


def judge(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts and verdict for every document (``doc_id, text``); a null text has no words and does not stay."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = read_lines(part.column("text"))
            content, failed, kept = _verdict(x, field)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, failed, kept, content))], ["doc_id", *names])

    kinds = dict.fromkeys(names, "long") | {"base_failed": "boolean", "kept": "boolean"}
    return docs.select("doc_id", "text").transform(map_batches, run, f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{k} {v}" for k, v in kinds.items()))


def keep_content(docs: DataFrame, field: LineField) -> DataFrame:
    """The documents that stay, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(_verdict(read_lines(part.column("text")), field)[2]))

    return docs.transform(map_batches, run, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents with a field fitted on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
