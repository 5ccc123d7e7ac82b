"""Scoring texts with a class-based bigram language model.

Words belong to classes; a text's probability is that of each class after the
one before, times that of each word within its class. Every word seen ``LEAST``
times or more is clustered by itself; rarer ones go by their endings, so unseen
words have a class too. Exchange clustering finds the classes in two steps.
First the most frequent words and the endings move one by one to the class that
makes the training text most likely, until none moves. Then all other words move
in rounds, half of them at a time, by the classes found beside them, until a
round adds less than a hundredth of what all rounds have added to the text's log
likelihood. Counts of words cover the whole training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.textscan import slices, text_bytes, words
from shortfall.llm.workers import map_batches
from shortfall.session import remove_stages, stage_table

CLASSES = 48
ALL = CLASSES + 1  # with the class of a text's end
LEAST = 5  # occurrences of a word with a unit of its own; these words travel with the model
FREQUENT = 1024  # words that are clustered first
FORMS = 256  # endings of all other words; a key's lowest bits


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and key of every word; the key's last byte stands for the word's last two."""
    data, at = text_bytes(texts)
    w = words(data, at, fold_case=True)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    last = low[w.end - 1] if len(w.end) else w.end
    before = np.where(w.end - w.start > 1, low[w.end - 2], 0) if len(w.end) else w.end
    form = ((last * 31 + before) % FORMS).astype(np.uint64)
    return w.doc, ((w.key & ~np.uint64(FORMS - 1)) | form).view(np.int64)


def _summed(counts: Iterator[tuple[np.ndarray, np.ndarray]], names: list[str], most: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Add up (key, count) arrays within a task before they leave it."""
    keys, numbers = [], []

    def add() -> tuple[np.ndarray, np.ndarray]:
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(at, np.concatenate(numbers), len(key)).astype(np.int64)

    for key, n in counts:
        keys.append(key)
        numbers.append(n)
        if sum(map(len, keys)) > most:
            key, n = add()
            keys, numbers = [key], [n]
            if len(key) > most // 2:
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names)
                keys, numbers = [], []
    if keys:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, add())), names)


def word_counts(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summed((np.unique(_keys(part.column("text"))[1], return_counts=True) for part in slices(batches)), ["key", "n"])

    return docs.select("text").transform(map_batches, run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _units(key: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Units of words: places in ``own``, the ordered keys of words with a unit; behind them the endings, then a text's end."""
    if not len(own):
        return key & (FORMS - 1)
    at = np.minimum(np.searchsorted(own, key), len(own) - 1)
    return np.where(own[at] == key, at, len(own) + (key & (FORMS - 1)))


def _sequence(doc: np.ndarray, unit: np.ndarray, texts: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit pairs of texts that begin after an end and close with one: text index, unit before, unit."""
    doc, unit = np.concatenate([doc, np.arange(texts)]), np.concatenate([unit, np.full(texts, end)])
    order = np.argsort(doc, kind="stable")
    doc, unit = doc[order], unit[order]
    return doc, np.append(end, unit[:-1]), unit


def _square(pairs: DataFrame, side: int) -> np.ndarray:
    """Sums of ``pair, n`` as a square table."""
    table, sums = np.zeros(side * side), pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table[sums.column("pair").to_numpy()] = sums.column("n").to_numpy()
    return table.reshape(side, side)


def unit_pairs(docs: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one in all texts, as a square table."""
    units = len(own) + FORMS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part in slices(batches):
                doc, key = _keys(part.column("text"))
                _, before, unit = _sequence(doc, _units(key, own), part.num_rows, units - 1)
                yield np.unique(before * units + unit, return_counts=True)

        yield from _summed(count(), ["pair", "n"])

    return _square(docs.select("text").transform(map_batches, run, "pair long, n long"), units)


def neighbours(docs: DataFrame, own: np.ndarray, settled: np.ndarray) -> DataFrame:
    """``word, near``: for each unit that is not settled, the units beside it and how often.

    A unit before the word has the number of units added. Settled units, which
    have the longest lists, get none.
    """
    units = len(own) + FORMS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part in slices(batches):
                doc, key = _keys(part.column("text"))
                _, a, b = _sequence(doc, _units(key, own), part.num_rows, units - 1)
                x, y = ~settled[a], ~settled[b]
                yield np.unique(np.concatenate([a[x] * 2 * units + b[x], b[y] * 2 * units + units + a[y]]), return_counts=True)

        yield from _summed(count(), ["link", "n"])

    links = docs.select("text").transform(map_batches, run, "link long, n long")
    links = links.select(F.expr(f"link div {2 * units}").alias("word"), (F.col("link") % (2 * units)).alias("near"), "n")
    # one shuffle serves both groupings
    return links.repartition("word").groupBy("word", "near").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("near"))


def _near(batch: pa.RecordBatch, units: int) -> tuple[np.ndarray, ...]:
    """Words of a batch of ``neighbours``; then by neighbour: row, whether it comes before, unit, count."""
    lists = batch.column("near")
    near, n = (x.to_numpy() for x in lists.flatten().flatten())
    return batch.column("word").to_numpy(), np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()), near >= units, near % units, n


def _class_pairs(links: DataFrame, owner: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, where one of the two words is not settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ALL * ALL)
        for batch in batches:
            word, row, before, unit, n = _near(batch, len(owner))
            once = ~before | settled[unit]  # two unsettled words list each other
            a, b = owner[word][row], owner[unit]
            table += np.bincount(np.where(before, b * ALL + a, a * ALL + b)[once], n[once], ALL * ALL)
        pair = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(table[pair].astype(np.int64))], ["pair", "n"])

    return _square(links.transform(map_batches, run, "pair long, n long"), ALL)


def _moves(links: DataFrame, owner: np.ndarray, table: np.ndarray, half: int) -> pa.Table:
    """``word, to``: words of one half that another class suits better, by the classes beside them."""
    pairs, ends = np.log(table + 0.1), np.log(table.sum(axis=0) + 1) + np.log(table.sum(axis=1) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, row, before, unit, n = _near(batch, len(owner))
            beside = np.bincount(row * 2 * ALL + before * ALL + owner[unit], n, len(word) * 2 * ALL).reshape(-1, 2 * ALL)
            after, ahead = beside[:, :ALL], beside[:, ALL:]
            gain = (after @ pairs.T + ahead @ pairs - after.sum(axis=1)[:, None] * ends)[:, :CLASSES]
            to, each = gain.argmax(axis=1), np.arange(len(word))
            better = (gain[each, to] > gain[each, owner[word]] + 1e-6) & (word % 2 == half)
            yield pa.RecordBatch.from_arrays([pa.array(word[better]), pa.array(to[better])], ["word", "to"])

    return links.transform(map_batches, run, "word long, to long").toArrow()


def place_words(docs: DataFrame, own: np.ndarray, owner: np.ndarray, settled: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units, and how often each class follows each other one, after the words that are not settled have moved."""
    weight = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    likely = lambda t: weight(t) - weight(t.sum(axis=0)) - weight(t.sum(axis=1))
    links = stage_table(neighbours(docs, own, settled), "neighbours")
    fixed = table - _class_pairs(links, owner, settled)
    first = last = likely(table)
    while True:
        begin = last
        for half in (0, 1):
            moves, moved = _moves(links, owner, table, half), owner.copy()
            moved[moves.column("word").to_numpy()] = moves.column("to").to_numpy()
            after = fixed + _class_pairs(links, moved, settled)
            if likely(after) > last:
                owner, table, last = moved, after, likely(after)
        if last - begin <= 0.01 * (last - first):
            remove_stages(docs.sparkSession, [links])
            return owner, table


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """A class for every unit but the last, which keeps a class of its own, ``classes``."""
    weight = lambda x: x * np.log(np.maximum(x, 1))
    total = pairs.sum(axis=0)
    own = np.empty(len(pairs), np.int64)
    own[np.argsort(-total, kind="stable")] = np.arange(len(pairs)) % classes
    own[-1] = classes
    member = np.eye(classes + 1)[own]
    right, left = pairs @ member, pairs.T @ member  # by unit: what follows it, what precedes it
    table = member.T @ right
    moved = 1
    while moved:
        moved = 0
        for u in np.flatnonzero(total[:-1] > 0):
            a, same = own[u], pairs[u, u]
            r, l = right[u].copy(), left[u].copy()
            r[a] -= same
            l[a] -= same
            table[a] -= r
            table[:, a] -= l
            table[a, a] -= same
            rows, columns, corner = table.sum(axis=1), table.sum(axis=0), table.diagonal()
            gain = (weight(table + r) - weight(table)).sum(axis=1) + (weight(table + l[:, None]) - weight(table)).sum(axis=0)
            gain += weight(corner + r + l + same) + weight(corner) - weight(corner + r) - weight(corner + l)
            gain -= weight(rows + total[u]) - weight(rows) + weight(columns + total[u]) - weight(columns)
            b = int(gain[:classes].argmax())
            b = b if gain[b] > gain[a] + 1e-6 else a
            table[b] += r
            table[:, b] += l
            table[b, b] += same
            if b != a:
                moved += 1
                own[u] = b
                right[:, a] -= pairs[:, u]
                right[:, b] += pairs[:, u]
                left[:, a] -= pairs[u]
                left[:, b] += pairs[u]
    return own


@dataclass
class ClassModel:
    """What scoring needs of the training text; ``counts`` is a written table of all words."""

    counts: DataFrame
    tokens: int
    types: int
    texts: int
    own: np.ndarray  # keys of words with a unit of their own, in order
    own_counts: np.ndarray
    owner: np.ndarray  # class of each unit
    follow: np.ndarray  # log10 probability of a class after another
    size: np.ndarray  # log10 of tokens and types of each class


def fit(docs: DataFrame) -> ClassModel:
    """Learn from all texts of ``docs``. Without texts every word is unknown."""
    counts = stage_table(word_counts(docs), "words")
    texts = docs.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") >= LEAST).toArrow().sort_by("key")
    own, n = top.column("key").to_numpy(), top.column("n").to_numpy()
    first = np.sort(np.argsort(-n, kind="stable")[:FREQUENT])
    pairs = unit_pairs(docs, own[first])
    classes = exchange(pairs, CLASSES).astype(np.int16)
    member = np.eye(ALL)[classes]
    table = member.T @ pairs @ member
    # other words start where their endings are
    owner = np.concatenate([classes[_units(own, own[first])], classes[len(first) :]])
    if len(first) < len(own):
        settled = np.ones(len(owner), bool)
        settled[: len(own)] = False
        settled[first] = True
        owner, table = place_words(docs, own, owner, settled, table)
    size = np.bincount(owner[: len(own)], n + 1, ALL)
    rare = counts.where(F.col("n") < LEAST).groupBy(F.col("key").bitwiseAND(F.lit(FORMS - 1)).alias("form"))
    for r in rare.agg(F.sum(F.col("n") + 1).alias("n")).collect():
        size[owner[len(own) + r.form]] += r.n
    size = np.log10(size + 1)
    size[CLASSES] = 0.0  # the end is the only token of its class
    table = table + 0.1
    return ClassModel(counts, int(total[0]) + texts, total[1] + (texts > 0), texts, own, n, owner, np.log10(table / table.sum(axis=1, keepdims=True)), size)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every document (``doc_id, text``).

    Both scores are log10 probabilities of the whole text and its end:
    ``base_score`` under add-one word frequencies, ``score`` under the class
    model. Perplexity is 10 to the power of -score / n_tokens. A null or empty
    text is its end alone. Rows are told apart by a number of their own, so ids
    may repeat or be null.
    """
    own, own_counts = model.own, model.own_counts
    owner, follow, size = model.owner, model.follow, model.size
    names = ["row", "doc_id", "key", "n", "n_tokens", "n_known", "seen", "flow"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for part in slices(batches):
            m, (doc, key) = part.num_rows, _keys(part.column("text"))
            row, first = np.arange(first, first + m), first + m
            units = _units(key, own)
            local = units < len(own)
            seen = np.log10(own_counts[units[local]] + 1)
            who, before, unit = _sequence(doc, units, m, len(own) + FORMS)
            flow = follow[owner[before], owner[unit]] - size[owner[unit]]
            ids = part.column("doc_id")
            per = lambda d, x=None: np.bincount(d, x, m).astype(np.int64 if x is None else np.float64)
            none = pa.nulls(m, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(row), ids, none, none, pa.array(per(doc) + 1), pa.array(per(doc[local])), pa.array(per(doc[local], seen)), pa.array(per(who, flow))], names)
            rare, times = np.unique(np.stack([doc[~local], key[~local]]), axis=1, return_counts=True)
            r = len(times)
            yield pa.RecordBatch.from_arrays([pa.array(row[rare[0]]), pa.nulls(r, ids.type), pa.array(rare[1]), pa.array(times), *[pa.nulls(r, pa.int64())] * 2, *[pa.nulls(r, pa.float64())] * 2], names)

    schema = f"row long, doc_id {dict(docs.dtypes)['doc_id']}, key long, n long, n_tokens long, n_known long, seen double, flow double"
    rows = stage_table(docs.select("doc_id", "text").transform(map_batches, run, schema), "scores")
    rare = rows.where("key is not null").select("row", "key", "n").join(model.counts.withColumnRenamed("n", "times"), "key")
    more = rare.groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("times") + 1)).alias("more_seen"))
    all_of = rows.where("key is null").join(more, "row", "left")
    ended = model.texts > 0
    seen = F.col("seen") + F.coalesce("more_seen", F.lit(0.0))
    end = float(np.log10(model.texts + 1))
    return all_of.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(ended)).alias("n_known"),
        (seen + end - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"), (seen + F.col("flow")).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
