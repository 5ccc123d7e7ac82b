"""Vectorised reading of words and byte strings from Arrow text columns.

The functions work on slices of about ``SLICE_BYTES`` of text, so a task's
memory stays small whatever the size of a batch; only a single text longer
than that makes a larger slice. A null text reads as an empty one.

Keys are 64-bit hashes. Byte strings are hashed as polynomials over a random
table of bytes, then mixed; distinct strings share a key with a chance of
about one in 2^60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C1B  # odd, and 3 modulo 8, which keeps the order of powers high
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.RandomState(20240229).randint(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a slice: byte span, index of the text, key."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    key: np.ndarray


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = np.full(max(n, SLICE_BYTES + 1), _BASE if which == "up" else _INVERSE, np.uint64)
        base[0] = 1
        _powers[which] = np.multiply.accumulate(base)
    return _powers[which][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (one more entry at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Keys of the byte strings ``data[start:end]``; with ``fold_case``, A-Z count as a-z."""
    return keys_between((_FOLDED if fold_case else _BYTES)[data], start, end)


def keys_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of the runs ``values[start:end]`` of random odd numbers that stand for letters."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", len(values) + 1)[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, at: np.ndarray, fold_case: bool = False) -> Words:
    """Every run of bytes other than space and ``\\t\\n\\v\\f\\r``, within its text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first, last = ~space, ~space
    first[1:] &= space[:-1] | edge[1:-1]
    last[:-1] &= space[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, np.searchsorted(at, start, "right") - 1, span_keys(data, start, end, fold_case))


def grams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and key of every run of ``n`` words; ``words`` must be in order."""
    if len(w.key) < n:
        return w.doc[:0], w.key[:0]
    m = len(w.key) - n + 1
    h = np.zeros(m, np.uint64)
    for i in range(n):
        h = h * np.uint64(0xD6E8FEB86659FD93) + w.key[i : i + m]
    whole = w.doc[:m] == w.doc[n - 1 :]
    return w.doc[:m][whole], mix(h[whole])
