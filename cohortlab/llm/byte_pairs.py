"""Byte-level BPE in linear time: longest matches, corrected by backtracking.

A sequence of tokens is the BPE encoding of its bytes exactly if every two
neighbours are, on their own, the encoding of their joined bytes.  So the
encoder takes the longest token at each place and backs up to a shorter one
wherever two neighbours don't agree; whether they do is remembered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.chunks import ChunkEncoder
from cohortlab.llm.words import row_slices

#: How a text is split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PAIRS = 1 << 17
REMEMBERED_PIECES = 1 << 16
REMEMBERED_CHUNKS = 500_000
#: Ids that are decoded at a time (one row at least).
DECODED_IDS = 1 << 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class BytePairEncoder:
    """Exact BPE ids of byte strings, for tokens whose id is also their merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self._split = regex.compile(pattern)
        self._fits = lru_cache(REMEMBERED_PAIRS)(self.are_neighbours)
        self._piece = lru_cache(REMEMBERED_PIECES)(self.encode_piece)
        self._matches = ahocorasick.Automaton()
        self._reach = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        for token, i in ranks.items():
            # A token that its own bytes don't merge to can only be a whole piece.
            parts = self.merged(token, 2)
            if len(parts) <= 2:
                self._matches.add_word(token.decode("latin-1"), i)
                if len(parts) == 2:
                    self._halves[i] = ranks[parts[0]], ranks[parts[1]]
        self._matches.make_automaton()
        #: The next shorter token that a token starts with.
        self._shorter = {i: next((ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n].decode("latin-1")
                                  in self._matches), None) for t, i in ranks.items()}

    def merged(self, piece: bytes, least: int = 1) -> list[bytes]:
        """The definition: merge the pair of lowest rank until none, or ``least`` parts, are left.  For short pieces."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def are_neighbours(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens.

        Takes their merges back, the latest first, and looks whether the parts
        beside the border would have merged before the merge just taken back.
        Of equal ranks, the left one merges first.
        """
        tokens, ranks, halves = self.tokens, self.ranks, self._halves
        before = 1 << 60
        while True:
            if ranks.get(tokens[left] + tokens[right], before) < before:
                return False
            if left > right and left in halves:
                before, left = left, halves[left][1]
            elif right in halves:
                before, right = right + 1, halves[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text, size, tokens = piece.decode("latin-1"), len(piece), self.tokens
        fits, shorter, longest = self._fits, self._shorter, self._matches.iter_long
        ids: list[int] = []
        # Most often the longest matches in a row are the answer.
        at = 0
        for end, i in longest(text):
            if ids and not fits(ids[-1], i):
                break
            ids.append(i)
            at = end + 1
        dead = set()
        while at < size:
            i = next(longest(text[at:at + self._reach]))[1]
            while True:
                while i is not None and (at + len(tokens[i]) in dead or (ids and not fits(ids[-1], i))):
                    i = shorter[i]
                if i is not None:
                    break
                dead.add(at)
                i = ids.pop()
                at -= len(tokens[i])
                i = shorter[i]
            ids.append(i)
            at += len(tokens[i])
        return ids

    def encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        """Ids of texts given as UTF-8."""
        return [[i for piece in self._split.findall(chunk.decode("utf-8")) for i in self._piece(piece.encode())]
                for chunk in chunks]


@lru_cache(2)
def _encoder(content: bytes) -> ChunkEncoder:
    return ChunkEncoder(BytePairEncoder(read_ranks(content)).encode_chunks, REMEMBERED_CHUNKS)


@lru_cache(2)
def _pieces(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    ranks = sorted(read_ranks(content).items(), key=lambda x: x[1])
    lengths = np.zeros(ranks[-1][1] + 2, dtype=np.int64)
    lengths[[i + 1 for _, i in ranks]] = [len(token) for token, _ in ranks]
    return np.frombuffer(b"".join(token for token, _ in ranks), dtype=np.uint8), np.cumsum(lengths)


class BytePairCodec:
    """Column functions for one vocabulary, a file of base64 tokens and ranks.

    The driver reads the file (under a megabyte) and broadcasts it, so
    executors need no copy.
    """

    def __init__(self, spark: SparkSession, rank_file: str | os.PathLike):
        with open(rank_file, "rb") as f:
            self._content = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """``array<int>`` of token ids of a string column.  Null and empty texts have no tokens."""
        content = self._content

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(content.value)
            for texts in batches:
                for part in row_slices(texts):
                    flat, rows = encoder(part)
                    yield pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(flat))

        return ids(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes (``binary``) that a column of token ids stands for; null stays null.  Unknown ids are an error."""
        content = self._content

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            data, ends = _pieces(content.value)
            for lists in (part for batch in batches for part in row_slices(batch, DECODED_IDS)):
                flat = np.asarray(lists.flatten(), dtype=np.int64)
                rows = np.concatenate(([0], np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(lists), 0)))))
                out = []
                for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                    begin, end = ends[flat[a:b]], ends[flat[a:b] + 1]
                    lengths = end - begin
                    if (lengths <= 0).any():
                        raise ValueError("an id is not in the vocabulary")
                    place = np.cumsum(lengths)
                    out.append(data[np.repeat(begin - place + lengths, lengths)
                                    + np.arange(int(place[-1]) if b > a else 0)].tobytes())
                yield pc.if_else(lists.is_null(), pa.scalar(None, pa.binary()), pa.array(out, pa.binary()))

        return decoded(ids)
