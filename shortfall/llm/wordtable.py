"""Token ids of lower-cased words, looked up for whole texts at once.

Texts are cut and their words looked up as arrays: a word is known by a 64-bit
key, and the ids of all words seen lately lie end to end in one array. That takes
less time than a dictionary of strings, and a small part of its memory.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable

import numpy as np
import regex

from shortfall.llm.bpe import Table
from shortfall.llm.textscan import keys_between

SPACE, LETTER, DIGIT, OTHER = range(4)


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """The kind of every code point, and a random odd number for it."""
    kind, every = np.full(0x110000, OTHER, np.uint8), "".join(map(chr, range(0x110000)))
    for k, name in ((SPACE, "White_Space"), (LETTER, "L"), (DIGIT, "N")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kind[run.start() : run.end()] = k
    return kind, np.random.RandomState(20240301).randint(0, 1 << 63, len(kind), dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def fold(text: str) -> str:
    """Composed letters in lower case."""
    text = unicodedata.normalize("NFC", text)
    # lower() gives a final sigma its own form; the vocabulary's scheme goes letter by letter
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def cut(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word among the code points of a lower-cased text.

    Words are English endings such as ``'s`` and ``'re``, runs of letters, single
    digits, and runs of anything else but white space.
    """
    kind = _letters()[0][codes]
    edge = np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT))[: len(kind)]
    start = np.flatnonzero(edge)
    end = np.append(start[1:], len(codes))
    words = kind[start] != SPACE
    start, end = start[words], end[words]
    mark = np.flatnonzero((codes[start] == ord("'")) & (end == start + 1))
    if len(mark):
        one, two = np.append(codes, [0, 0]).astype(np.int64)[start[mark] + np.array([[1], [2]])]
        long = np.isin(one << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        size = np.where(long, 2, np.isin(one, list(map(ord, "stmd"))).astype(np.int64))
        mark, size = mark[size > 0], size[size > 0]
        end[mark] += size
        start[mark + 1] += size  # the letters behind the ending are the next word, if any are left
        left = start < end
        start, end = start[left], end[left]
    return start, end


class WordTable:
    """Joins the ids of words; only words not seen lately are encoded.

    ``encode`` gives one flat array of ids and the number of ids of each word.
    With ``limit`` words the memory starts afresh.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 800_000) -> None:
        self.encode, self.limit = encode, limit
        self._forget(0)

    def _forget(self, room: int) -> None:
        self.room = max(self.limit, room)
        self.number = Table(np.zeros(0, np.int64), np.zeros(0, np.int64), -1, self.room)
        self.ids, self.first, self.words = np.zeros(0, np.int32), np.zeros(1, np.int64), 0  # word n has ids[first[n] : first[n + 1]]

    def _add(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids, count = self.encode(words)
        used, total = int(self.first[self.words]), self.words + len(words)
        if used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids[:used], np.zeros(used // 2 + 2 * len(ids), np.int32))
        if total >= len(self.first):
            self.first = np.append(self.first[: self.words + 1], np.zeros(total // 2 + len(words), np.int64))
        self.ids[used : used + len(ids)] = ids
        self.first[self.words + 1 : total + 1] = used + np.cumsum(count)
        self.number.add(keys, np.arange(self.words, total))
        self.words = total

    def texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each lower-cased text, as little-endian 32-bit integers."""
        joined = " ".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        start, end = cut(codes)
        keys = (keys_between(_letters()[1][codes], start, end) >> np.uint64(1)).astype(np.int64)
        number = self.number(keys)
        if (new := np.flatnonzero(number < 0)).size:
            fresh, at = np.unique(keys[new], return_index=True)
            if self.words + len(fresh) > self.room or len(self.ids) > 16 * self.room:
                self._forget(len(keys))
                new = np.arange(len(keys))
                fresh, at = np.unique(keys, return_index=True)
            self._add(fresh, [joined[a:b].encode() for a, b in zip(start[new[at]].tolist(), end[new[at]].tolist())])
            number[new] = self.number(keys[new])
        first = self.first[number]
        count = self.first[number + 1] - first
        after = np.cumsum(count)
        ids = self.ids[np.repeat(first - after + count, count) + np.arange(after[-1] if len(after) else 0)]
        border = np.cumsum([len(t) + 1 for t in texts])
        edge = 4 * np.append(0, after)[np.searchsorted(start, np.append(0, border))]
        data = ids.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip(edge.tolist(), edge[1:].tolist())]
