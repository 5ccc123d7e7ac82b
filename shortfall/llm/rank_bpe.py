"""Byte-level BPE as SQL: a recursive query merges tokens until none fit together.

A text is cut into words, and words that a worker has not met lately become rows
of (word, position, token). The query joins neighbours with the table of merges
and contracts each word's pair of least rank, the leftmost first, until no pair
is left in any. DuckDB runs it within the task, on one batch of words at a time;
Spark deals out the texts. Decoding joins tokens with their bytes and gathers
these in order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.bpe import PIECES
from shortfall.llm.textscan import slices
from shortfall.llm.wordids import WordIds, id_lists, packed
from shortfall.llm.workers import map_batches

BATCH_WORDS = 20_000
REMEMBERED = 600_000

# Pairs of the least rank that overlap, as in "aaaa", form a run; every other one of a run is contracted, from its
# first on. ``gap`` counts from the last token that begins no such pair: a token with an odd gap begins a contraction,
# one with an even gap ends it. All pairs of the least rank can go in one step, since a new token never goes into a
# merge that ranks before its own. A word's last token has no partner, so no run crosses into the next word.
MERGE = """
WITH RECURSIVE token(word, pos, id) USING KEY (pos) AS (
    SELECT word, pos, id FROM letters
  UNION ALL
    (WITH near AS (
        SELECT word, pos, id, row_number() OVER w AS n, CASE WHEN lead(word) OVER w = word THEN lead(id) OVER w END AS next_id
        FROM token WHERE id IS NOT NULL WINDOW w AS (ORDER BY pos)),
    ranked AS (SELECT word, pos, id, n, made FROM near LEFT JOIN merges ON id = first AND next_id = second),
    least AS (SELECT word, min(made) AS best FROM ranked GROUP BY word),
    fitting AS (SELECT word, pos, id, n, best, made = best AS fits FROM ranked JOIN least USING (word)),
    runs AS (
        SELECT *, n - coalesce(max(CASE WHEN fits THEN NULL ELSE n END)
                               OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gap
        FROM fitting)
    SELECT word, pos, CASE WHEN gap % 2 = 0 THEN NULL WHEN fits THEN best ELSE id END
    FROM runs WHERE best IS NOT NULL))
SELECT pos, id FROM token WHERE id IS NOT NULL ORDER BY pos
"""

GATHER = "SELECT row, list(bytes ORDER BY pos) AS pieces FROM tokens JOIN pieces USING (id) GROUP BY row ORDER BY row"


@lru_cache(maxsize=1)
def stand_ins() -> dict[int, str]:
    """Characters that the two libraries' editions of Unicode class differently, each with a plain one of the class that counts."""
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    out = {}
    for kind, plain in ((r"\p{L}", "a"), (r"\p{N}", "0")):
        asked = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={})
        right, seen = set(bytes(asked.encode_ordinary(every)).decode()), set(regex.findall(kind, every))
        out |= {ord(c): plain for c in right - seen} | {ord(c): "#" for c in seen - right if ord(c) not in out}
    return out


class Splitter:
    """Cuts texts into words; ``unlike`` is what ``stand_ins`` tells."""

    def __init__(self, unlike: dict[int, str]) -> None:
        self.unlike, self.letters = unlike, frozenset(map(chr, unlike))
        self.suspect = re.compile(f"[{chr(min(unlike, default=0x10FFFF))}-\U0010FFFF]")

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self.suspect.search(text) or self.letters.isdisjoint(text):
            return PIECES.findall(text)
        return [text[m.start() : m.end()] for m in PIECES.finditer(text.translate(self.unlike))]


class Ranks(NamedTuple):
    """A vocabulary: every token's bytes and rank, and the one merge that makes each longer token."""

    pieces: dict[bytes, int]
    merges: np.ndarray
    whole: dict[bytes, int]  # tokens that no merge makes; only a word equal to one becomes it


@lru_cache(maxsize=4)
def read_ranks(path: str) -> Ranks:
    """Read lines of base64 bytes and rank.

    A token's rank is also that of the merge that makes it. Of the ways to cut it
    in two, only the one that merges of lower rank leave can ever occur.
    """
    with open(path, "rb") as f:
        pieces = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    merges, whole = [], {}
    for token, rank in pieces.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [pieces.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            i = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[i] >= rank:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append((pieces[parts[0]], pieces[parts[1]], rank))
        elif len(parts) > 2:
            whole[token] = rank
    return Ranks(pieces, np.array(merges, np.int32).reshape(-1, 3), whole)


class Remembered(WordIds):
    """Forgets the words met last when there are too many, as frequent ones are met early."""

    def texts(self, texts: list[list]) -> list[bytes]:
        if len(self.known) > self.limit:
            for word in list(self.known)[self.limit // 2 :]:
                del self.known[word]
        return super().texts(texts)


class Coder:
    """Encodes and decodes in one worker process, with the vocabulary as tables of its own database in memory."""

    def __init__(self, ranks: Ranks) -> None:
        self.whole = ranks.whole
        self.letter = np.array([ranks.pieces[bytes([b])] for b in range(256)], np.int32)
        # no merge reaches across two bytes that stand side by side in no token, so words are cut there
        self.meet = np.zeros(1 << 16, bool)
        joined = np.frombuffer(b"".join(ranks.pieces), np.uint8).astype(np.int64)
        inside = np.ones(len(joined), bool)
        inside[np.cumsum([0, *map(len, ranks.pieces)])[:-1]] = False
        self.meet[(joined[:-1] << 8 | joined[1:])[inside[1:]]] = True
        self.db = duckdb.connect(config={"threads": 1})
        self._table("merges", dict(zip(("first", "second", "made"), ranks.merges.T)))
        self._table("pieces", {"id": np.array(list(ranks.pieces.values()), np.int32), "bytes": pa.array(list(ranks.pieces), pa.binary())})
        self.encoded = Remembered(self.merge, REMEMBERED)

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def merge(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        out: list[bytes] = []
        for a in range(0, len(words), BATCH_WORDS):
            batch = [w.encode() for w in words[a : a + BATCH_WORDS]]
            owner = np.repeat(np.arange(len(batch)), list(map(len, batch)))
            data = np.frombuffer(b"".join(batch), np.uint8)
            first = np.ones(len(data), bool)
            first[1:] = (owner[1:] != owner[:-1]) | ~self.meet[data[:-1].astype(np.int64) << 8 | data[1:]]
            self.db.register("letters", pa.table({"word": np.cumsum(first, dtype=np.int32), "pos": np.arange(len(data), dtype=np.int32), "id": self.letter[data]}))
            found = self.db.execute(MERGE).fetchnumpy()
            ids = packed(np.asarray(found["id"]), np.bincount(owner[found["pos"]], minlength=len(batch)))
            out += [np.array([self.whole[w]], "<i4").tobytes() if w in self.whole else i for w, i in zip(batch, ids)] if self.whole else ids
        return out

    def gather(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row of ids stands for."""
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        flat = ids.flatten()
        self.db.register("tokens", pa.table({"row": np.repeat(np.arange(len(ids), dtype=np.int32), size), "pos": np.arange(len(flat), dtype=np.int32), "id": flat}))
        found = self.db.sql(GATHER).to_arrow_table().combine_chunks()
        if not found.num_rows:
            return pa.array([b""] * len(ids), pa.binary())
        # a row's pieces lie side by side, so they are its text already
        lists = found.column("pieces").chunk(0)
        pieces = lists.values.cast(pa.large_binary())
        _, edges, data = pieces.buffers()
        edges = np.frombuffer(edges, np.int64, len(pieces) + 1, 8 * pieces.offset)[lists.offsets.to_numpy()]
        length = np.zeros(len(ids) + 1, np.int64)
        length[found.column("row").to_numpy() + 1] = np.diff(edges)
        ends = pa.py_buffer(edges[0] + np.cumsum(length))
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, ends, data]).cast(pa.binary())


_coders: dict[str, Coder] = {}


def _coder(path: str, ranks: Ranks) -> Coder:
    if path not in _coders:
        _coders[path] = Coder(ranks)
    return _coders[path]


def encode(df: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` with the token ids of each whole ``text``. A null or empty text has none.

    Strings of special tokens are ordinary text. Repeated rows are encoded alike.
    """
    ranks, unlike = read_ranks(rank_file), stand_ins()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, split = _coder(rank_file, ranks), Splitter(unlike)
        for part in slices(batches):
            ids = coder.encoded.texts([split(t or "") for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), id_lists(ids)], ["doc_id", "ids"])

    return df.select("doc_id", "text").transform(map_batches, run, f"doc_id {dict(df.dtypes)['doc_id']}, ids array<int>")


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, data`` for ``df`` (``doc_id, ids``): the bytes that the ids stand for.

    They are valid UTF-8 if the ids are those of a whole text. Null ids give no
    bytes, nor does an id that the vocabulary lacks.
    """
    ranks = read_ranks(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(rank_file, ranks)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                rows = batch.slice(a, 256)
                yield pa.RecordBatch.from_arrays([*rows.columns, coder.gather(rows.column("ids"))], ["doc_id", "ids", "data"])

    return df.select("doc_id", "ids").transform(map_batches, run, f"doc_id {dict(df.dtypes)['doc_id']}, ids array<int>, data binary")


def document_rank_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with the vocabulary for many languages; digests of ids and decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode(encode(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
