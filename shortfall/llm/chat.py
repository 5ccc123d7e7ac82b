"""Chat formatting: turns become marked text, with the part to learn from flagged.

A template says declaratively which roles may follow which, how a turn is
marked, and which roles' texts carry the loss. Its control strings are
escaped inside texts, so the formatted text reads back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from shortfall.llm.workers import map_batches


@dataclass(frozen=True)
class Template:
    """``follows`` maps each role to the roles that may come next; the empty
    string stands for the start. ``learn`` names the roles whose texts carry the loss."""

    open: str = "### "
    named: str = ":\n"
    close: str = "</turn>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learn: tuple[str, ...] = ("assistant",)

    def escape(self, text: str) -> str:
        """Double every backslash, and break each control string with one after its first character.

        Control strings that overlap, as in ``####``, are broken wherever one begins.
        """
        marks = "|".join(re.escape(mark) for mark in (self.open.strip(), self.named, self.close.strip()))
        return re.sub(f"(?=({marks})).", r"\g<0>\\", text.replace("\\", "\\\\"), flags=re.S)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's pieces in order, each with its loss flag."""
        return [(f"{self.open}{self.escape(role)}{self.named}", False), (self.escape(text), role in self.learn), (self.close, False)]

    def read(self, formatted: str) -> tuple[list[tuple[str, str]], str]:
        """Roles and texts of the whole turns that ``formatted`` begins with, and what is left after them."""
        o, n, c = map(re.escape, (self.open, self.named, self.close))
        plain = lambda s: re.sub(r"\\(.)", r"\1", s, flags=re.S)
        turns, end = [], 0
        for m in re.finditer(f"{o}(.*?){n}(.*?){c}", formatted, re.S):
            if m.start() != end:
                break
            turns.append((plain(m[1]), plain(m[2])))
            end = m.end()
        return turns, formatted[end:]


READ_CHARS = 1 << 20  # formatted text that is read back at once
SEGMENTS = "array<struct<text:string,loss:boolean>>"


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, segments, in_order`` for every turn, a conversation's turns one after another in a partition.

    Turns are ordered by ``turn``, then role and text, so repeated turn numbers
    have a fixed order too. A null role or text reads as empty. ``in_order``
    tells whether the role may follow the one before; turns out of order are
    kept. A conversation may be longer than memory: only its last role is held.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = object(), ""
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for c, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text"))):
                if c != conv:
                    conv, state = c, ""
                role = role or ""
                out[0].append(c)
                out[1].append([{"text": t, "loss": m} for t, m in template.segments(role, text or "")])
                out[2].append(role in template.follows.get(state, ()))
                state = role
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], kind), pa.array(out[2], pa.bool_())], ["conv_id", "segments", "in_order"])

    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return ordered.transform(map_batches, walk, f"conv_id long, segments {SEGMENTS}, in_order boolean")


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations, read them back from the formatted text, and digest what was read.

    One row per conversation: turns, a digest of roles and texts, length and
    digest of the text under the loss mask, length of the formatted text, and
    whether all turns came in an allowed order. No turns, no rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        state: list = []
        done: list[tuple] = []
        held = 0
        unread: list[str] = []  # formatted text of the conversation, turns run together

        def read(s: list) -> None:
            turns, rest = template.read("".join(unread))
            unread[:] = [rest]
            for role, text in turns:
                s[1] += 1
                s[2].update(f"{role}\n{text}\n".encode())

        def close(s: list) -> tuple:
            read(s)
            if unread.pop():
                raise ValueError(f"conversation {s[0]} does not read back")
            return s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5], s[6]

        for batch in batches:
            for c, pieces, ok in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "segments", "in_order"))):
                if not state or state[0] != c:
                    if state:
                        done.append(close(state))
                    state = [c, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                formatted = "".join(p["text"] for p in pieces)
                unread.append(formatted)
                held += len(formatted)
                if held > READ_CHARS:
                    read(state)
                    held = 0
                for p in pieces:
                    if p["loss"]:
                        learned = re.sub(r"\\(.)", r"\1", p["text"], flags=re.S)
                        state[3] += len(learned)
                        state[4].update(learned.encode())
                state[5] += len(formatted)
                state[6] &= ok
            if len(done) > 5000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
                done = []
        if state:
            done.append(close(state))
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])

    return format_turns(turns, template).transform(map_batches, 
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    )
