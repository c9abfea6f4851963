"""Encode texts by encoding each distinct piece of them once.

Byte-level tokenizers split a text by a pattern before they merge, and the
pattern always splits before a single space between two visible characters.
So a text's ids are those of its space-led chunks in a row, and a chunk that
was seen before (most are) is looked up instead of encoded.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cohortlab.llm.words import spans_of_hashes, text_bytes

CACHED_CHUNKS = 250_000

_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
#: First byte of the letters from U+00C0 to U+00FF, none of which is a space.
_LATIN = 0xC3


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each chunk (and the end of the last), and row offsets into the chunks."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 2:
        seen = _VISIBLE[data]
        before, after = seen.copy(), seen
        before[1:] |= data[:-1] == _LATIN
        after = seen | (data == _LATIN)
        cut[1:-2] = (data[1:-1] == 32) & before[:-2] & after[2:]
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


def is_inner_chunk(chunk: bytes) -> bool:
    """Whether a chunk starts with a single space and ends visibly, so that others can stand beside it."""
    return (len(chunk) > 2 and chunk[0] == 32 and (0x20 < chunk[1] < 0x7F or chunk[1] == _LATIN)
            and (0x20 < chunk[-1] < 0x7F or chunk[-2] == _LATIN))


class ChunkEncoder:
    """Token ids of whole string arrays; ``encode`` turns a list of chunks into lists of ids."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], remembered: int = CACHED_CHUNKS):
        self._encode, self._most = encode, remembered
        self._bases = tuple(1_000 + secrets.randbelow(2_000_000_000) for _ in range(2))
        self.forget()

    def forget(self) -> None:
        """Release the remembered chunks; a reused Python worker would keep them."""
        self._place: dict[int, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.int32)
        self._ends = np.zeros(1 << 16, dtype=np.int64)
        self._used = 0

    def _learn(self, keys: list[int], chunks: list[bytes]) -> None:
        lists = self._encode(chunks)
        known = len(self._place)
        lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        total = int(lengths.sum())
        while known + len(lists) + 1 > len(self._ends):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        while self._used + total > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        self._ids[self._used:self._used + total] = np.fromiter(
            (i for ids in lists for i in ids), dtype=np.int32, count=total)
        self._ends[known + 1:known + 1 + len(lists)] = self._used + np.cumsum(lengths)
        self._used += total
        self._place.update(zip(keys, range(known, known + len(keys)), strict=True))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and row offsets into them."""
        data, offsets = text_bytes(texts)
        starts, rows = chunk_spans(data, offsets)
        if len(starts) < 2:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        hashes = spans_of_hashes(data, starts[:-1], starts[1:], bases=self._bases)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._place) + len(keys) > self._most:
            self.forget()
        names = keys.tolist()
        place = [self._place.get(k, -1) for k in names]
        places = np.array(place, dtype=np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            raw = data.tobytes()
            a, b = starts[first[new]].tolist(), starts[first[new] + 1].tolist()
            self._learn([names[i] for i in new.tolist()], [raw[x:y] for x, y in zip(a, b, strict=True)])
            places[new] = np.arange(len(self._place) - len(new), len(self._place))
        begin, end = self._ends[places], self._ends[places + 1]
        lengths = (end - begin)[which]
        ends = np.cumsum(lengths)
        index = np.repeat(begin[which] - ends + lengths, lengths) + np.arange(int(ends[-1]))
        return self._ids[index], np.concatenate(([0], ends))[rows]
