"""Byte-level BPE encoding by speculation and verification, and decoding.

Merging byte pairs one by one is slow, and mostly needless: taking the longest
vocabulary entry at each place nearly always gives the same tokens. So every
new word gets that greedy proposal first. A token sequence is what merging
would give exactly if each token is, and no merge would ever reach across the
border of two neighbours; that is tested for all pairs of a batch at once.
Only words with a failing pair are merged exactly.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.textscan import slices
from shortfall.llm.wordids import WordIds, id_lists, packed
from shortfall.llm.workers import map_batches

# How the vocabulary's byte-level scheme splits a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"
)
NEVER = 2**31 - 1


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Table:
    """Look up many 64-bit keys at once; a missing key gives ``missing``. There is room for ``room`` keys at least."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int, room: int = 0) -> None:
        bits = max(4, (4 * len(keys)).bit_length(), (2 * room).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, missing, np.int32)
        self.add(keys, values)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        at, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[at[left]] < 0]
            self.keys[at[free]] = keys[free]  # of several for one slot, the last stays
            kept = free[self.keys[at[free]] == keys[free]]
            self.values[at[kept]] = values[kept]
            left = np.setdiff1d(left, kept)
            at[left] = (at[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self._slot(keys)
        there = self.keys[at]
        astray = np.flatnonzero((there != keys) & (there >= 0))
        while len(astray):
            at[astray] = (at[astray] + 1) & self.mask
            there = self.keys[at[astray]]
            astray = astray[(there != keys[astray]) & (there >= 0)]
        return self.values[at]


class Vocabulary:
    """Merges and tokens of a byte-level BPE tokenizer file.

    Methods on many words take UTF-8 byte strings and return one flat array of
    ids and the number of ids of each word.
    """

    def __init__(self, spec: str) -> None:
        data, letters = json.loads(spec), byte_letters()
        model = data["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.inner, self.last = np.zeros(257, np.int32), np.zeros(257, np.int32)
        for letter, byte in letters.items():
            self.inner[byte], self.last[byte] = vocab[letter], vocab[letter + suffix]
        self.inner[256] = self.last[256] = -1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        joined = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(joined)}
        a, b, self.made = np.array(joined, np.int64).T
        self.rank = Table(a << 32 | b, np.arange(len(joined)), NEVER)
        if not suffix:
            self.ids = {as_bytes(t): i for t, i in vocab.items() if t not in self.added}
            self.bytes = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
            self._edges()
            self._prefixes()

    def merge(self, word: bytes, trace: list | None = None) -> list[int]:
        """Exact BPE of one word: always merge the pair that ranks first, the leftmost of equals.

        ``trace`` gets (rank, place of the left part, place of the right part) of every merge.
        """
        token = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(m[0], i, i + 1, a, b) for i, (a, b) in enumerate(zip(token, token[1:])) if (m := self.merges.get((a, b)))]
        heapq.heapify(heap)
        while heap:
            rank, i, j, a, b = heapq.heappop(heap)
            if token[i] != a or after[i] != j or token[j] != b:
                continue
            if trace is not None:
                trace.append((rank, i, j))
            token[i], token[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[i] < len(token):
                before[after[i]] = i
                if m := self.merges.get((token[i], token[after[i]])):
                    heapq.heappush(heap, (m[0], i, after[i], token[i], token[after[i]]))
            if before[i] >= 0 and (m := self.merges.get((token[before[i]], token[i]))):
                heapq.heappush(heap, (m[0], before[i], i, token[before[i]], token[i]))
        return [t for t in token if t >= 0]

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of like length as a matrix of bytes, 256 beyond the end; words over 32 bytes are left out."""
        size = np.array(list(map(len, words)), np.int64)
        start, data = np.cumsum(size) - size, np.frombuffer(b"".join(words), np.uint8)
        for low, high in ((0, 4), (4, 8), (8, 12), (12, 20), (20, 32)):
            rows = np.flatnonzero((size > low) & (size <= high))
            if len(rows):
                at = np.arange(high)
                there = at < size[rows, None]
                yield rows, np.where(there, data[np.minimum(start[rows, None] + at, len(data) - 1)].astype(np.int16), np.int16(256))

    def _flat(self, words: list[bytes], parts: list[tuple[np.ndarray, np.ndarray]], rest: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Gather matrices of ids, -1 where there is none, in the words' order; ``rest`` encodes words over 32 bytes."""
        long = [i for i, w in enumerate(words) if len(w) > 32]
        tokens, owner = [], []
        for rows, ids in parts:
            there = ids >= 0
            tokens.append(ids[there])
            owner.append(np.repeat(rows, there.sum(axis=1)))
        for i in long:
            tokens.append(np.array(rest(words[i]), np.int32))
            owner.append(np.full(len(tokens[-1]), i))
        if not tokens:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        owner, tokens = np.concatenate(owner), np.concatenate(tokens)
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def merge_many(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE of many words: one merge in each word at a time."""
        parts = []
        for rows, data in self._by_length(words):
            token = self.inner[data]
            end = (data < 256).sum(axis=1) - 1
            each = np.arange(len(data))
            token[each, end] = self.last[data[each, end]]
            token = np.pad(token, ((0, 0), (0, 1)), constant_values=-1)
            pair = lambda a, b: np.where((a >= 0) & (b >= 0), self.rank(a.astype(np.int64) << 32 | np.maximum(b, 0)), NEVER)
            rank = np.pad(pair(token[:, :-1].ravel(), token[:, 1:].ravel()).reshape(len(data), -1), ((0, 0), (0, 1)), constant_values=NEVER)
            done, live, column = token.copy(), each, np.arange(token.shape[1])
            while True:
                at = rank.argmin(axis=1)
                best = rank[np.arange(len(rank)), at]
                going = best < NEVER
                if not going.all():
                    done[live[~going]] = token[~going]
                    token, rank, live, at, best = token[going], rank[going], live[going], at[going], best[going]
                if not len(live):
                    break
                row = np.arange(len(live))
                later = np.minimum(column + (column > at[:, None]), len(column) - 1)
                token, rank = np.take_along_axis(token, later, 1), np.take_along_axis(rank, later, 1)
                token[row, at] = self.made[best]
                rank[row, at] = pair(token[row, at], token[row, at + 1])
                inside = row[at > 0]
                rank[inside, at[inside] - 1] = pair(token[inside, at[inside] - 1], token[inside, at[inside]])
            parts.append((rows, done))
        return self._flat(words, parts, self.merge)

    def _edges(self) -> None:
        """For each token, what stood at its left and right edge while it was merged, and the rank of the merge that ended it."""
        size = max(self.bytes) + 1
        left: list[list] = [[] for _ in range(size)]
        right: list[list] = [[] for _ in range(size)]
        self.sound = np.zeros(size, bool)
        for i, word in sorted(self.bytes.items(), key=lambda x: len(x[1])):
            trace: list = []
            if word not in self.ids or self.merge(word, trace) != [i]:
                continue
            self.sound[i] = True
            if trace:
                rank, _, j = trace[-1]  # the last merge joined the part before j and the part from j
                a, b = self.ids[word[:j]], self.ids[word[j:]]
                left[i] = [(t, rank if end == NEVER else end) for t, end in left[a]]
                right[i] = [(t, rank if end == NEVER else end) for t, end in right[b]]
            left[i].append((i, NEVER))
            right[i].append((i, NEVER))
        deep = max(max(map(len, left)), max(map(len, right)))
        table = np.full((2, 2, deep, size), -1, np.int64)
        for side, rows in enumerate((left, right)):
            for i, row in enumerate(rows):
                if row:
                    table[side, :, : len(row), i] = np.array(row[::-1]).T
        self.left, self.right = table

    def _prefixes(self) -> None:
        """Number the prefixes of all tokens, with a table of how a byte extends them."""
        number: dict[bytes, int] = {b"": 0}
        keys, token = [], [-1]
        for word in sorted(self.ids, key=len):
            for n in range(1, len(word) + 1):
                if word[:n] not in number:
                    number[word[:n]] = len(token)
                    keys.append(number[word[: n - 1]] << 9 | word[n - 1])
                    token.append(self.ids.get(word[:n], -1))
        self.extend = Table(np.array(keys, np.int64), np.arange(1, len(token)), 0)
        self.token_of = np.array(token, np.int32)

    def propose_many(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each place, for many words."""
        parts = []
        for rows, data in self._by_length(words):
            data = np.pad(data, ((0, 0), (0, 1)), constant_values=256).astype(np.int64)
            ids = np.full(data.shape, -1, np.int32)
            live, start, n = np.arange(len(data)), np.zeros(len(data), np.int64), 0
            while len(live):
                token, end = np.full(len(live), -1, np.int32), start.copy()
                going, prefix, at = np.arange(len(live)), np.zeros(len(live), np.int64), start.copy()
                while len(going):
                    prefix = self.extend(prefix << 9 | data[live[going], at])
                    going, prefix, at = going[prefix > 0], prefix[prefix > 0].astype(np.int64), at[prefix > 0] + 1
                    found = self.token_of[prefix]
                    token[going[found >= 0]], end[going[found >= 0]] = found[found >= 0], at[found >= 0]
                ids[live, n] = token
                more = data[live, end] < 256
                live, start, n = live[more], end[more], n + 1
            parts.append((rows, ids))
        return self._flat(words, parts, self.merge)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge reaches across the border of tokens ``a`` and ``b``, for all pairs at once."""
        good = np.ones(len(a), bool)
        for x, x_end in zip(*self.right):
            todo = np.flatnonzero(good & (x[a] >= 0))
            if not len(todo):
                break
            for y, y_end in zip(*self.left):
                todo = todo[good[todo] & (y[b[todo]] >= 0)]
                if not len(todo):
                    break
                rank = self.rank(x[a[todo]] << 32 | y[b[todo]])
                # among equal ranks the leftmost pair goes first
                good[todo[(rank < x_end[a[todo]]) & (rank <= y_end[b[todo]]) & (rank < NEVER)]] = False
        return good

    def encode_pieces(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word: proposed, verified, and merged exactly where that fails."""
        flat, count = self.propose_many(words)
        owner = np.repeat(np.arange(len(words)), count)
        failing = np.zeros(len(words), bool)
        failing[owner[~self.sound[flat]]] = True
        near = np.flatnonzero(owner[1:] == owner[:-1])
        failing[owner[near[~self.compatible(flat[near], flat[near + 1])]]] = True
        out = packed(flat, count)
        wrong = np.flatnonzero(failing).tolist()
        for i, ids in zip(wrong, packed(*self.merge_many([words[i] for i in wrong]))):
            out[i] = ids
        return out

    def encode(self, texts: list[str], known: WordIds, split: Callable[[str], list[str]]) -> list[bytes]:
        """Packed ids of whole texts; ``split`` readies what lies between added tokens for ``known``, as its words or otherwise."""
        if not any(token in text for token in self.added for text in texts):
            return known.texts(list(map(split, texts)))
        parts = [self.special.split(text) for text in texts]
        plain = iter(known.texts([split(p) for ps in parts for p in ps[::2]]))
        added = {token: np.array([i], "<i4").tobytes() for token, i in self.added.items()}
        return [b"".join(added[p] if n % 2 else next(plain) for n, p in enumerate(ps)) for ps in parts]


_loaded: dict[str, tuple[Vocabulary, WordIds]] = {}


def _vocabulary(spec: str) -> tuple[Vocabulary, WordIds]:
    """The vocabulary of a tokenizer file's content, read once in each worker process."""
    name = hashlib.sha256(spec.encode()).hexdigest()
    if name not in _loaded:
        v = Vocabulary(spec)
        _loaded[name] = v, WordIds(lambda words: v.encode_pieces([w.encode() for w in words]))
    return _loaded[name]


def encode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` with the token ids of each whole ``text``. A null or empty text has none."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, known = _vocabulary(spec)
        for part in slices(batches):
            ids = v.encode([t or "" for t in part.column("text").to_pylist()], known, PIECES.findall)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), id_lists(ids)], ["doc_id", "ids"])

    kind = dict(df.dtypes)["doc_id"]
    return df.select("doc_id", "text").transform(map_batches, run, f"doc_id {kind}, ids array<int>")


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """``df`` (``doc_id, ids``) with ``text`` read from the ids, added tokens included.

    Bytes that aren't valid UTF-8 become U+FFFD, as they may when ids were cut.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = _vocabulary(spec)[0].bytes.__getitem__
        for batch in batches:
            lists = batch.column("ids")
            for a in range(0, batch.num_rows, 256):
                part = lists.slice(a, 256)
                texts = [b"".join(map(piece, ids.values.tolist() if ids.is_valid else ())).decode("utf-8", "replace") for ids in part]
                rows = batch.slice(a, 256)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), part, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = dict(df.dtypes)["doc_id"]
    return df.select("doc_id", "ids").transform(map_batches, run, f"doc_id {kind}, ids array<int>, text string")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode(encode(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
