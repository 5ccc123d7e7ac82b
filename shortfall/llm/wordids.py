"""Token ids of words, remembered between texts within a worker process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class WordIds:
    """Joins the ids of words; only words not seen lately are encoded.

    Ids are kept as little-endian 32-bit integers. The memory is bounded: with
    ``limit`` words it starts afresh, and long words are not kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 800_000) -> None:
        self.encode, self.limit, self.known = encode, limit, {}

    def texts(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its words."""
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        new = list({w for text in texts for w in text if w not in known})
        known.update(zip(new, self.encode(new)))
        out = [b"".join(map(known.__getitem__, text)) for text in texts]
        for w in new:
            if len(w) > 64:
                del known[w]
        return out


def packed(ids: np.ndarray, count: np.ndarray) -> list[bytes]:
    """Cut one flat array of ids into packed ids of ``count`` each."""
    data, end = ids.astype("<i4").tobytes(), (4 * np.cumsum(count)).tolist()
    return [data[a:b] for a, b in zip([0, *end], end)]


def id_lists(ids: list[bytes]) -> pa.Array:
    """An Arrow column of int lists from packed ids."""
    at = np.zeros(len(ids) + 1, np.int64)
    np.cumsum([len(x) // 4 for x in ids], out=at[1:])
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
