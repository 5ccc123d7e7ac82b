"""Removing long passages that occur more than once, found with suffix arrays.

A suffix array over a whole corpus would have to order every byte, so two steps
keep it to the places where a repeat begins or ends. First, in every string of
``length`` bytes the smallest key among its short byte grams marks an anchor;
equal strings have equal anchors. Text whose anchors occur once repeats
nowhere, and where all strings around an anchor occur again, all are repeats.
Second, what agrees in part is cut into blocks of neighbouring strings. All
strings of a block share a core, so a block is written as few symbols: the
bytes before the core, the core's number, the bytes behind it. Blocks are dealt
out by core and put in order by two-stage suffix sorting: suffixes smaller than
their successors are sorted directly, the rest follow from them in one scan over
the buckets of first symbols. Adjacent suffixes that have a whole string in
common are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.graph import by_id
from shortfall.llm.textscan import mix, slices, span_keys, text_bytes
from shortfall.llm.workers import map_batches
from shortfall.session import remove_stages, stage_table

GRAM = 32  # bytes of an anchor
BLOCK = 20  # strings in a block; with the core's two digits a string is 21 symbols, three packed words
CROWD = 10_000  # blocks of one core that are ordered in one task at most
DIGIT = 254  # symbols: 0 the end, 1-256 bytes, 257-510 digits of a core's number


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes: text index, place, first and last start of its strings."""
    wide, none = length - GRAM + 1, np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    start = np.arange(len(data) - GRAM + 1)
    low = np.uint64(0xFFFFFFFF)
    order = (span_keys(data, start, start + GRAM) & ~low) | start.astype(np.uint64)  # the leftmost of equal keys
    blocks = np.pad(order, (0, -len(order) % wide), constant_values=np.iinfo(np.uint64).max).reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    first = start[: len(order) - wide + 1]
    least = (np.minimum(behind[first], ahead[first + wide - 1]) & low).astype(np.int64)
    doc = np.searchsorted(at, first, "right") - 1
    inside = first + length <= at[doc + 1]
    first, doc, least = first[inside], doc[inside], least[inside]
    if not len(least):
        return none, none, none, none
    new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])))
    return doc[new], least[new], first[new], first[np.append(new[1:], len(first)) - 1]


def _batch(names: list[str], *arrays: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a.view(np.int64) if a.dtype == np.uint64 else a) for a in arrays], names)


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, place, first, last, whole, partly`` of anchors that occur again.

    ``whole``: all its strings do. ``partly``: equal anchors have other strings
    too; of those with equal strings, one stands for all. Both are aggregates, so
    no task holds all places of an anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = text_bytes(part.column("text"))
            doc, place, first, last = anchors(data, at, length)
            if len(doc):
                around = span_keys(data, first, last + length) + (place - first).astype(np.uint64)
                own = [(x - at[doc]).astype(np.int32) for x in (place, first, last)]
                yield _batch(["anchor", "around", "doc_id", "place", "first", "last"], span_keys(data, place, place + GRAM), around, part.column("doc_id").to_numpy()[doc], *own)

    rows = docs.where("doc_id is not null").select("doc_id", "text").transform(map_batches, run, "anchor long, around long, doc_id long, place int, first int, last int")
    rows, own = stage_table(rows, "places-of-anchors"), ["doc_id", "place", "first", "last"]
    groups = stage_table(rows.groupBy("anchor", "around").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in own)), "surroundings")
    several = stage_table(groups.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "several")
    whole = by_id(rows, groups.where("n > 1").select("around"), "around").select(*own, F.lit(True).alias("whole"), F.lit(False).alias("partly"))
    partly = by_id(groups, several, "anchor").select(*own, F.lit(False).alias("whole"), F.lit(True).alias("partly"))
    seen = stage_table(whole.union(partly), "anchors")
    remove_stages(docs.sparkSession, [rows, groups, several])
    return seen


def blocks(docs: DataFrame, partly: DataFrame, length: int) -> DataFrame:
    """Cut the strings around anchors into blocks: ``core, sides, doc_id, at, low, high``.

    ``at`` is the start of the block's first string; only the strings from
    ``low`` to ``high`` within the block belong to its anchor.
    """
    places = F.collect_list(F.struct("place", "first", "last")).alias("places")
    lists = stage_table(partly.groupBy("doc_id").agg(places), "places")
    items = lists.agg(F.sum(4 * F.size("places"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = text_bytes(part.column("text"))
            lists = part.column("places")
            doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            place, first, last = (x.to_numpy() + at[doc] for x in lists.flatten().flatten())
            # blocks are laid out from the anchor backwards, alike around equal anchors
            a, b = (place - last) // BLOCK, (place - first) // BLOCK
            row = np.repeat(np.arange(len(doc)), b - a + 1)
            number = np.arange(len(row)) - np.repeat(np.cumsum(b - a + 1) - (b - a + 1), b - a + 1) + a[row]
            end = place[row] - number * BLOCK  # start of the block's last string, and of the core
            begin = end - BLOCK + 1
            core = span_keys(data, end, begin + length) + number.astype(np.uint64)
            offsets = np.concatenate([np.arange(BLOCK - 1), np.arange(length, length + BLOCK - 1)])
            at_side = begin[:, None] + offsets
            inside = (at_side >= at[doc[row], None]) & (at_side < at[doc[row] + 1, None])
            sides = np.where(inside, data[np.clip(at_side, 0, max(len(data) - 1, 0))], 0).astype(np.uint8)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(offsets)), len(row), [None, pa.py_buffer(sides.tobytes())]).cast(pa.binary())
            own = [x.astype(np.int32) for x in (begin - at[doc[row]], np.maximum(first[row] - begin, 0), np.minimum(last[row] - begin, BLOCK - 1))]
            yield _batch(["core", "sides", "doc_id", "at", "low", "high"], core, packed, part.column("doc_id").to_numpy()[doc[row]], *own)

    texts = by_id(docs.select("doc_id", "text"), lists, "doc_id", longs=items)
    return texts.transform(map_batches, run, "core long, sides binary, doc_id long, at int, low int, high int")


def suffix_order(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` in order, as far as their first 21 symbols tell; ``words`` holds seven symbols from each place."""
    n, symbols = len(text), int(text.max(initial=0)) + 1
    after = np.append(text[1:], 0)
    change = np.flatnonzero(text != after)
    smaller = (text < after)[change[np.searchsorted(change, np.arange(n))]]
    direct = np.flatnonzero(smaller)
    direct = direct[np.lexsort((words[direct + 14], words[direct + 7], words[direct]))]
    bounds = np.searchsorted(text[direct], np.arange(symbols + 1))
    waiting: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    waiting[text[-1]].append(np.array([n - 1]))  # before it comes only the empty suffix
    out = []
    for c in range(symbols):
        wave = np.concatenate(waiting[c]) if waiting[c] else direct[:0]
        bucket = [wave]
        while len(wave):  # a run of one symbol follows from its own end
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == c]
            bucket.append(wave)
        bucket.append(direct[bounds[c] : bounds[c + 1]])
        out.append(np.concatenate(bucket))
        larger = out[-1][out[-1] > 0] - 1
        larger = larger[text[larger] > c]
        if len(larger):
            larger = larger[np.argsort(text[larger], kind="stable")]
            edge = np.flatnonzero(np.diff(text[larger])) + 1
            for part in np.split(larger, edge):
                waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def repeats_in_blocks(core: np.ndarray, sides: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of each block's strings occur again; ``core`` numbers the blocks' cores, below ``DIGIT`` squared."""
    width = 2 * BLOCK
    text = np.empty((len(core), width), np.int64)
    text[:, : BLOCK - 1], text[:, BLOCK + 1 :] = sides[:, : BLOCK - 1] + 1, sides[:, BLOCK - 1 :] + 1
    text[:, BLOCK - 1], text[:, BLOCK] = 257 + core // DIGIT, 257 + core % DIGIT
    text = text.ravel()
    padded = np.append(text, np.zeros(21, np.int64)).astype(np.uint64)
    words = np.zeros(len(padded) - 6, np.uint64)
    for i in range(7):
        words = words << np.uint64(9) | padded[i : len(words) + i]
    order = suffix_order(text, words)
    block, string = order // width, order % width
    order = order[(string >= low[block]) & (string <= high[block])]  # low and high lie within the block
    a, b = order[:-1], order[1:]
    same = (words[a] == words[b]) & (words[a + 7] == words[b + 7]) & (words[a + 14] == words[b + 14])
    found = np.zeros(len(text), bool)
    found[a[same]] = found[b[same]] = True
    return found.reshape(-1, width)[:, :BLOCK]


def crowded_strings(cut: DataFrame, length: int) -> DataFrame:
    """``doc_id, span`` of repeats within blocks whose cores are too common for one task.

    Equal blocks repeat each other. One of each is taken apart into its strings,
    which meet by the key of core and side bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = batch.column("low").to_numpy().astype(np.int64), batch.column("high").to_numpy()
            row = np.repeat(np.arange(len(low)), high - low + 1)
            string = np.arange(len(row)) - np.searchsorted(row, row) + low[row]
            sides, width = np.frombuffer(b"".join(batch.column("sides").to_pylist()), np.uint8), 2 * BLOCK - 2
            start = row * width + string  # a string's bytes before and behind the core are neighbours
            core = batch.column("core").to_numpy().view(np.uint64)[row]
            key = mix(span_keys(sides, start, start + BLOCK - 1) ^ mix(core + string.astype(np.uint64)))
            at = batch.column("at").to_numpy()[row] + string
            yield _batch(["string", "doc_id", "span"], key, batch.column("doc_id").to_numpy()[row], at << 32 | (at + length))

    cut = cut.withColumn("block", F.xxhash64("core", "sides", "low", "high"))
    equal = stage_table(cut.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block"), "equal-blocks")
    start = F.col("at").cast("long")
    spans = by_id(cut, equal, "block").select("doc_id", (F.shiftleft(start + F.col("low"), 32) + start + F.col("high") + length).alias("span"))
    strings = stage_table(cut.dropDuplicates(["block"]).transform(map_batches, run, "string long, doc_id long, span long"), "strings")
    again = stage_table(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "again")
    return spans.union(by_id(strings, again, "string").select("doc_id", "span"))


def repeated_strings(cut: DataFrame, length: int, share: int = 25_000) -> DataFrame:
    """``doc_id, span`` of repeats within blocks (a written table); ``span`` is start * 2^32 + end.

    A task orders about ``share`` blocks at a time, each of which takes 2.5 KB
    meanwhile. Cores with more than ``CROWD`` blocks are left to ``crowded_strings``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settle(table: pa.Table) -> pa.RecordBatch:
            core = table.column("core").to_numpy()
            sides = np.frombuffer(b"".join(table.column("sides").to_pylist()), np.uint8).reshape(len(core), -1)
            low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
            found = np.zeros((len(core), BLOCK), bool)
            begin = np.flatnonzero(np.append(True, core[1:] != core[:-1]))
            number = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(core))))
            several = np.diff(np.append(begin, len(core)))[number] > 1
            for first in range(0, len(begin), DIGIT * DIGIT):
                mine = np.flatnonzero(several & (number >= first) & (number < first + DIGIT * DIGIT))
                if len(mine):
                    found[mine] = repeats_in_blocks(number[mine] - first, sides[mine].astype(np.int64), low[mine], high[mine])
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, a), (_, b) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            at = table.column("at").to_numpy()[row].astype(np.int64)
            return _batch(["doc_id", "span"], table.column("doc_id").to_numpy()[row], (at + a) << 32 | (at + b - 1 + length))

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= share:
                table = pa.Table.from_batches(held)
                core = table.column("core").to_numpy()
                cut = int(np.searchsorted(core, core[-1]))  # the last core may go on in the next batch
                if cut:
                    yield settle(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held))

    crowds = stage_table(cut.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("core"), "crowds")
    few = by_id(cut, crowds, "core", "left_anti") if crowds.count() else cut
    spans = few.repartition("core").sortWithinPartitions("core").transform(map_batches, run, "doc_id long, span long")
    return spans.union(crowded_strings(by_id(cut, crowds, "core", "left_semi"), length)) if few is not cut else spans


def _repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with ``_spans``, the repeated stretches of each text as start * 2^32 + end."""
    seen = repeated_anchors(docs, length)
    span = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last") + length
    cut = stage_table(blocks(docs, seen.where("partly"), length), "blocks")
    partial = repeated_strings(cut, length)
    spans = seen.where("whole").select("doc_id", span.alias("span")).union(partial)
    lists = stage_table(spans.groupBy("doc_id").agg(F.collect_list("span").alias("_spans")), "spans")
    remove_stages(docs.sparkSession, [seen, cut])
    return by_id(docs, lists, "doc_id", "left", lists.agg(F.sum(4 + F.size("_spans"))).first()[0] or 0)


def _covered(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a slice's texts, where each text starts, and which bytes the text's ``_spans`` cover."""
    data, at = text_bytes(part.column("text"))
    lists = part.column("_spans")
    size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    doc, spans = np.repeat(np.arange(part.num_rows), size), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    depth = np.bincount((spans >> 32) + at[doc], minlength=len(data) + 1) - np.bincount((spans & 0xFFFFFFFF) + at[doc], minlength=len(data) + 1)
    return data, at, np.cumsum(depth)[:-1] > 0


def _rest(data: np.ndarray, at: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Where each text's rest starts, and the rests."""
    left = np.append(0, np.cumsum(~gone))[at]
    return left, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(left.astype(np.int64).tobytes()), pa.py_buffer(data[~gone].tobytes())]).cast(pa.binary())


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every document (``doc_id, text``; ids are unique longs).

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same text or another, is removed; ``kept`` is the rest as bytes
    and may start or end within a character. All strings are judged on the
    input. A null text is empty; texts shorter than ``length`` stay as they are.
    So do rows without an id, which count as no other text's repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at, gone = _covered(part)
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            starts = at[:-1][at[:-1] < at[1:]]
            edge[starts] = gone[starts]
            runs, (left, kept) = np.append(0, np.cumsum(edge))[at], _rest(data, at, gone)
            yield _batch(["doc_id", "kept", "n_bytes", "n_removed", "n_spans"], part.column("doc_id"), kept, np.diff(at), np.diff(at) - np.diff(left), np.diff(runs))

    found = _repeats(docs.select("doc_id", "text"), length)
    return found.transform(map_batches, run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with the same repeats taken out of ``text``, and with them any character they cut; all rows and columns stay."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at, gone = _covered(part)
            if len(data):
                letter = np.cumsum((data & 0xC0) != 0x80) - 1
                gone = (np.bincount(letter, gone) > 0)[letter]
            text = _rest(data, at, gone)[1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([text if c == "text" else part.column(c) for c in names], names)

    return _repeats(docs, length).select(*names, "_spans").transform(map_batches, run, docs.schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur again."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
