"""Training sequences of fixed length in which related documents follow each other.

Documents are tokenized and cut into full windows; what is left of each is a
tail.  Tails are dealt into shards, alike ones together.  Each shard has a BM25
inverted index; a tail opens a sequence, and the unused tails that it retrieves
best fill the rest.  The last one is cut to fit and opens the next sequence, so
only the very end of a shard's row of tails can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from cohortlab.llm.chunks import ChunkEncoder, is_inner_chunk
from cohortlab.llm.storage import written
from cohortlab.llm.words import release_freed_memory, row_slices

WINDOW = 1024
SHARD_TAILS = 1000
_K1, _B = 1.2, 0.75


@lru_cache(2)
def _encoder(content: bytes) -> ChunkEncoder:
    ranks = read_ranks(content)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    size[list(ranks.values())] = list(map(len, ranks))

    def encode(chunks: list[bytes]) -> list[list[int]]:
        """Chunks that can follow each other are encoded in one text and told apart by their lengths."""
        joint = [i for i, c in enumerate(chunks) if is_inner_chunk(c)]
        ids = encoding.encode_ordinary(b"".join([chunks[i] for i in joint]).decode("utf-8"))
        ends = np.searchsorted(np.cumsum(size[ids]), np.cumsum([len(chunks[i]) for i in joint])) + 1
        out: list = [None] * len(chunks)
        for i, a, b in zip(joint, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            out[i] = ids[a:b]
        return [encoding.encode_ordinary(c.decode("utf-8")) if found is None else found
                for c, found in zip(chunks, out, strict=True)]

    return ChunkEncoder(encode)


class TailIndex:
    """BM25 inverted index over the distinct token ids of a shard's tails."""

    def __init__(self, tails: list[np.ndarray]):
        found = [np.unique(t, return_counts=True) for t in tails]
        terms = np.concatenate([f[0] for f in found])
        counts = np.concatenate([f[1] for f in found]).astype(np.float64)
        owner = np.repeat(np.arange(len(tails)), [len(f[0]) for f in found])
        order = np.argsort(terms, kind="stable")
        self.vocabulary, first, held = np.unique(terms[order], return_index=True, return_counts=True)
        self.ends = np.concatenate((first, [len(terms)])).tolist()
        length = np.array([len(t) for t in tails], dtype=np.float64)
        norm = _K1 * (1 - _B + _B * length / length.mean())
        idf = np.log1p((len(tails) - held + 0.5) / (held + 0.5))
        self.owner = owner[order]
        self.weight = np.repeat(idf, held) * (counts * (_K1 + 1) / (counts + norm[owner]))[order]
        self.terms = [np.searchsorted(self.vocabulary, f[0]).tolist() for f in found]
        self.size = len(tails)

    def ranked(self, tail: int) -> np.ndarray:
        """All tails by their score for the terms of one of them; ties in their given order."""
        spans = [slice(self.ends[t], self.ends[t + 1]) for t in self.terms[tail]]
        score = np.bincount(np.concatenate([self.owner[s] for s in spans]),
                            np.concatenate([self.weight[s] for s in spans]), minlength=self.size)
        return np.argsort(-score, kind="stable")


def fill_windows(tails: list[np.ndarray], window: int, room: int) -> Iterator[tuple[int, int, int, bool]]:
    """(tail, start, length, opens) of each piece, in order; ``room`` is free in the sequence left open before."""
    if not tails:
        return
    index, unused = TailIndex(tails), np.ones(len(tails), dtype=bool)
    tail, start, ranked = 0, 0, None
    while tail is not None:
        opens = room == 0
        if opens or ranked is None:
            room = room or window
            ranked = iter(index.ranked(tail).tolist())
        length = min(room, len(tails[tail]) - start)
        yield tail, start, length, opens
        room, start = room - length, start + length
        if start == len(tails[tail]):
            unused[tail], start = False, 0
            tail = next((t for t in ranked if unused[t]), None)


def packed_documents(docs: DataFrame, rank_file: str | os.PathLike, end_id: int = 0, window: int = WINDOW,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of sequences of ``window`` tokens that hold every document once, each followed by ``end_id``.

    Returns (id, start, length, ids, doc_tokens, sequence_id, offset) per
    piece: the piece's token ids as little-endian 4-byte numbers, where it starts in its document and in its
    sequence, and the document's length in tokens.  Sequences are full, except
    that the last tails of each partition are cut into sequences whose lengths
    are powers of two, which need no padding either.

    A null or empty text is its end token alone.  Repeated rows are packed as
    often as they occur.  A row of any length is cut freely.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = _encoder(content.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            row = 0
            for part in row_slices(batch.column(1)):
                flat, rows = encoder(part)
                flat = np.insert(flat, rows[1:], end_id)
                rows = rows + np.arange(len(rows))
                sizes = np.diff(rows)
                pieces = -(-sizes // window)
                owner = np.repeat(np.arange(len(part)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, sizes[owner] - start)
                ends = np.concatenate((rows[owner] + start, rows[-1:])).astype(np.int32)
                ids = batch.column(0).slice(row, len(part)).take(pa.array(owner))
                # Alike tails share their smallest token pair more often than others do.
                pairs = (flat[:-1].astype(np.uint64) << np.uint64(17) | flat[1:].astype(np.uint64))
                pairs = np.append(pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1), np.uint64(2 ** 63 - 1))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(start), pa.array(length),
                     pa.Array.from_buffers(pa.binary(), len(owner), [None, *map(pa.py_buffer, (
                         4 * ends, np.append(flat, 0).astype("<u4")))]),
                     pa.array(sizes[owner]), pa.array(sequence + np.arange(len(owner))),
                     pa.array(np.minimum.reduceat(pairs, ends[:-1]).view(np.int64)), pa.array(length == window)],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "likeness", "full"])
                sequence += len(owner)
                row += len(part)
        encoder.forget()
        release_freed_memory()

    windows = written(docs.select(id_col, text_col).mapInArrow(
        cut, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "likeness long, full boolean"), "token-windows")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sign keeps these sequences apart from the full windows.
        sequence, room = -1 - (TaskContext.get().partitionId() << 32), 0
        waiting: list[tuple] = []

        pieces: list[tuple] = []

        def emitted(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in found], id_type), pa.array([p[1] for p in found], pa.int64()),
                 pa.array([len(p[2]) for p in found], pa.int64()),
                 pa.array([p[2].tobytes() for p in found], pa.binary()),
                 *(pa.array([p[k] for p in found], pa.int64()) for k in (3, 4, 5))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def packed(rows: list[tuple]) -> None:
            nonlocal sequence, room
            for tail, start, length, opens in fill_windows([r[2] for r in rows], window, room):
                if opens:
                    sequence, room = sequence - 1, window
                name, before, ids, size = rows[tail]
                pieces.append((name, before + start, ids[start:start + length], size, sequence, window - room))
                room -= length

        for batch in batches:
            ids, start, tokens, size = (column.to_pylist() for column in batch.columns)
            waiting += zip(ids, start, [np.frombuffer(t, "<u4") for t in tokens], size, strict=True)
            while len(waiting) >= SHARD_TAILS:
                packed(waiting[:SHARD_TAILS])
                waiting = waiting[SHARD_TAILS:]
                done = [p for p in pieces if room == 0 or p[4] != sequence]
                pieces = pieces[len(done):]
                yield emitted(done)
        packed(waiting)
        if room:
            done = [p for p in pieces if p[4] != sequence]
            pieces = done + list(in_powers_of_two(pieces[len(done):], sequence))
        yield emitted(pieces)
        pieces.clear()
        release_freed_memory()

    tails = windows.where("not full").select("id", "start", "ids", "doc_tokens", "likeness")
    # Copies can be a large part of all rows; their tails go to several partitions.
    tails = tails.repartition("likeness", F.pmod(F.xxhash64("id"), F.lit(16))).sortWithinPartitions(
        "likeness", "id", "start")
    filled = tails.select("id", "start", "ids", "doc_tokens").mapInArrow(
        fill, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    full = windows.where("full").select("id", "start", "length", "ids", "doc_tokens", "sequence_id",
                                        F.lit(0).cast("long").alias("offset"))
    return full.union(filled).withColumnRenamed("id", id_col)


def in_powers_of_two(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    """Cut the pieces of one short sequence into sequences whose lengths are powers of two, the longest first."""
    left = sum(len(p[2]) for p in pieces)
    room = 0
    for name, start, ids, size, _, _ in pieces:
        while len(ids):
            if room == 0:
                total = room = 1 << (left.bit_length() - 1)
                sequence -= 1
            part = ids[:room]
            yield name, start, part, size, sequence, total - room
            room, left = room - len(part), left - len(part)
            start, ids = start + len(part), ids[len(part):]
