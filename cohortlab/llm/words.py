"""Words and word shingles of whole Arrow string arrays, hashed without Python loops.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as
a-z.  A word's hash is a polynomial in its bytes modulo two primes, read off
prefix sums, so the cost is a few vector operations per byte.  (Modulo a power
of two, repetitive texts that clash are easy to build, whatever the base.)
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
#: Bytes that are hashed at a time (one span at least); the tables of powers are as long.
HASHED_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
#: The two largest primes below 2**31, so that sums over a block of bytes stay below 2**64.
_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_640_531_527, 1_013_904_223)
_U = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that are no part of a word of letters and digits, such as punctuation.
SYMBOLS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_table(base: int, prime: int, size: int) -> np.ndarray:
    table = _powers.get((base, prime), np.ones(1, dtype=_U))
    while len(table) < size:
        table = np.concatenate((table, table * _U(pow(base, len(table), prime)) % _U(prime)))
        if len(table) <= 2 * HASHED_BYTES:
            _powers[base, prime] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its row offsets into them; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def spans_of_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None,
                    bases: tuple[int, int] = _BASES) -> np.ndarray:
    """Hash of each byte span; spans are ordered and do not overlap.  ``table`` maps bytes first."""
    out = np.empty(len(starts), dtype=_U)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, origin + HASHED_BYTES, side="right")))
        block = data[origin:int(ends[last - 1])]
        if table is not None:
            block = table[block]
        block = block.astype(_U) + _U(1)
        a, b = starts[first:last] - origin, ends[first:last] - origin
        found = np.zeros(last - first, dtype=_U)
        for base, prime in zip(bases, _PRIMES, strict=True):
            sums = np.zeros(len(block) + 1, dtype=_U)
            np.cumsum(block * _power_table(base, prime, len(block))[:len(block)], out=sums[1:])
            back = _power_table(pow(base, -1, prime), prime, len(block) + 1)
            found = found << _U(31) | (sums[b] - sums[a]) % _U(prime) * back[a] % _U(prime)
        out[first:last] = found
        first = last
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and row offsets into the words.  ``between`` marks the bytes between words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([True], space[:-1])) | edge[:-1]
    after = np.concatenate((space[1:], [True])) | edge[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of each text, and row offsets into them."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets, between)
    return spans_of_hashes(data, starts, ends, LOWER), rows


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for millions of 64-bit numbers a sort beats the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    hashes, rows = word_hashes(texts)
    joined = np.zeros(max(0, len(hashes) - size + 1), dtype=_U)
    for i in range(size):
        joined = joined * _U(_BASE) + hashes[i:len(hashes) - size + 1 + i] if len(joined) else joined
    joined = mix(joined)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= size:
            yield distinct(joined[a:b - size + 1])
        elif b > a:
            whole = _U(b - a)
            with np.errstate(over="ignore"):
                for h in hashes[a:b]:
                    whole = whole * _U(_BASE) + h
            yield mix(np.array([whole], dtype=_U))
        else:
            yield np.zeros(0, dtype=_U)


def release_freed_memory() -> None:
    """Give freed memory back to the system; reused Python workers would keep it beside the executor's own."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def row_slices(texts: pa.Array, most_bytes: int = 2 * BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most_bytes`` of text, or as many list elements, each (one row at least)."""
    length = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    lengths = np.asarray(pc.fill_null(length(texts), 0), dtype=np.int64)
    part = np.cumsum(lengths) // most_bytes
    cuts = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(texts)])) if len(texts) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield texts.slice(a, b - a)
    release_freed_memory()
