"""Reductions that run within a scan, on Arrow batches.

They serve questions whose answer is small while a grouped aggregate would have
to shuffle nearly every cell to find it. Each task hands on only what can still
matter; exact joins and aggregates then finish the work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The helpers need only numpy and pyarrow, so they are shipped to the workers by
# value: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_BITS, MOST_BITS = 1 << 23, 1 << 26  # filters of 1 to 8 MB


def first_values(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """``column_name, value, first_line``: each task's first ``limit`` distinct non-null values of every column.

    The first ones of all tasks together hold the table's first ones. Values are text; order is that of ``src_line``, then of the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, dict[str, int]] = {c: {} for c in columns}
        for batch in batches:
            lines = batch.column("src_line").to_numpy()
            order = np.argsort(lines, kind="stable")
            for c, held in best.items():
                if not len(lines) or (len(held) == limit and lines[order[0]] > max(held.values())):
                    continue
                coded = batch.column(c).dictionary_encode()
                codes = pc.fill_null(coded.indices, -1).to_numpy()[order]
                found, place = np.unique(codes, return_index=True)
                first = lines[order][place]
                near = (found >= 0) & (first <= np.sort(first[found >= 0])[:limit].max(initial=-(2**63)))
                for value, line in zip(coded.dictionary.take(pa.array(found[near])).to_pylist(), first[near].tolist()):
                    held[value] = min(line, held.get(value, line))
                best[c] = dict(sorted(held.items(), key=lambda x: (x[1], x[0]))[:limit])
        rows = [(c, value, line) for c, held in best.items() for value, line in held.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["column_name", "value", "first_line"])

    cells = df.select("src_line", *[F.col(c).cast("string").alias(c) for c in columns])
    return cells.mapInArrow(run, "column_name string, value string, first_line long")


def _number_bits(data: np.ndarray, start: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Place in a filter of ``bits`` bits of the digits ``data[start : start + length]``."""
    value = np.zeros(len(start), np.uint64)
    for i in range(length):
        value = value * np.uint64(10) + (data[start + i] - 48).astype(np.uint64)
    mixed = (value + np.uint64((length & 63) << 58)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each begins, with the end of the last."""
    texts = texts.cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def _each_bit(numbers: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = _text_bytes(batch.column(0))
            length = np.diff(at)
            bits = [_number_bits(data, at[:-1][length == n], n, size) for n in np.unique(length).tolist()]
            if bits:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(bits))], ["bit"])

    return numbers.mapInArrow(run, "bit long")


def number_filter(numbers: DataFrame) -> bytes:
    """A filter that lets all ``numbers`` (texts of ASCII digits, in the only column) pass, and few others.

    It has about 16 bits for each number, up to ``MOST_BITS`` in all.
    """
    size = min(max(LEAST_BITS, 1 << (16 * numbers.count()).bit_length()), MOST_BITS)
    words = _each_bit(numbers, size).groupBy((F.col("bit") / 32).cast("int").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits"))
    found = words.toArrow()  # at most MOST_BITS / 32 rows
    out = np.zeros(size // 32, "<u4")
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out.tobytes()


def numbers_within(df: DataFrame, columns: Sequence[str], lengths: Sequence[int], passing: bytes) -> DataFrame:
    """``src_line, variant``: the digit strings of the given lengths anywhere in a row's texts that pass the filter."""
    lengths = sorted(set(lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(passing, np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = [batch.column(c) for c in columns]
            # a space ends every cell, so no number reaches into the next one
            data, at = _text_bytes(pc.binary_join_element_wise(*cells, "", " ", null_handling="replace", null_replacement=""))
            count = np.append(0, np.cumsum((data >= 48) & (data <= 57)))
            row, text = [], []
            for n in lengths:
                start = np.flatnonzero(count[n:] - count[:-n] == n)
                bit = _number_bits(data, start, n, 8 * len(held))
                start = start[(held[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
                row.append(np.searchsorted(at, start, "right") - 1)
                text += [data[s : s + n].tobytes().decode() for s in start.tolist()]
            lines = batch.column("src_line").take(pa.array(np.concatenate(row)))
            yield pa.RecordBatch.from_arrays([lines, pa.array(text, pa.string())], ["src_line", "variant"])

    texts = df.select("src_line", *[F.col(c).cast("string").alias(c) for c in columns])
    return texts.mapInArrow(run, "src_line long, variant string")
