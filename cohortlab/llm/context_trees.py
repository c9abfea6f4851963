"""Text probabilities by context-tree weighting over bytes.

Each byte is eight binary decisions.  For each decision and each number of
preceding bytes (none up to ``DEPTH``), a Krichevsky-Trofimov estimator counts
what followed in the training texts; the weighting mixes the estimates of all
depths by how well each explains those counts.  The product over a text's
bytes is its probability, so minus its logarithm is a code length.

The model covers every byte string of the corpus and grows with it.  No task
holds all of it: documents are dealt into blocks, each block asks the shards of
the model about its distinct byte strings, and the shards answer in the order
of the questions, so that the strings themselves travel once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import written
from cohortlab.llm.words import LOWER, distinct, mix, row_slices, spans_of_hashes, text_bytes, word_spans

DEPTH = 5
BLOCK_TEXT = 16 << 20
#: Text that is expanded to byte strings at a time (one row at least).
SLICE_TEXT = 4 << 20
#: Ends a text; never part of UTF-8.  Texts are preceded by as many as there are context bytes.
END = 0xFF
_U = np.uint64
_TOP = 2  # depths below this one are few and are mixed on the driver


def byte_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each byte to score: its context and itself as one number (the nearest context byte first).

    Also row offsets into these, the hash of each word, and row offsets into
    the words.  Texts are scored as lower-case words with single spaces between.
    """
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    words = spans_of_hashes(data, starts, ends, LOWER)
    marks = np.zeros(len(data) + 1, dtype=np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    keep = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    if len(data):
        # Adjacent words touch no byte twice, but a row can end where the next begins.
        keep[starts], keep[ends - 1] = True, True
    later = np.ones(len(starts), dtype=bool)
    later[rows[:-1][rows[:-1] < rows[1:]]] = False
    keep[starts[later] - 1] = True
    text = LOWER[data]
    text[starts[later] - 1] = 32
    kept = np.concatenate(([0], np.cumsum(keep)))[offsets]
    row = np.repeat(np.arange(len(texts)), np.diff(kept))
    stream = np.full(int(kept[-1]) + len(texts) * (DEPTH + 1), END, dtype=np.uint8)
    stream[np.arange(int(kept[-1])) + row * (DEPTH + 1) + DEPTH] = text[keep]
    keys = stream.astype(_U)
    for back in range(1, DEPTH + 1):
        keys[back:] |= stream[:-back].astype(_U) << _U(8 * (DEPTH + 1 - back))
    scored = np.ones(len(stream), dtype=bool)
    first = kept[:-1] + np.arange(len(texts)) * (DEPTH + 1)
    scored[(first[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[scored], kept + np.arange(len(texts) + 1), words, rows


def _log_gamma(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    shift = np.zeros_like(x)
    for i in range(6):
        shift += np.log(x + i)
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) - shift


def _estimated(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1)


def _weighted(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Log of half the node's own probability and half that of its children."""
    return np.logaddexp(own, below) - math.log(2)


class _Level:
    """One depth and one of the eight decisions: the nodes that a shard's byte strings pass."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, bit: int):
        byte = keys & _U(255)
        context = keys >> _U(8 * (DEPTH + 1 - depth)) if depth else np.zeros_like(keys)
        node = (context << _U(8)) | (_U(1 << bit) | (byte >> _U(8 - bit)))
        self.nodes, self.first, self.at = np.unique(node, return_index=True, return_inverse=True)
        self.ones = ((byte >> _U(7 - bit)) & _U(1)).astype(bool)
        size = len(self.nodes)
        self.n1 = np.bincount(self.at, counts * self.ones, minlength=size)
        self.n0 = np.bincount(self.at, counts * ~self.ones, minlength=size)
        self.own = _estimated(self.n0, self.n1)
        self.log = self.own

    def add_children(self, child: _Level) -> None:
        below = np.bincount(self.at[child.first], child.log, minlength=len(self.nodes))
        self.log = _weighted(self.own, below)

    def mixed(self, deeper: np.ndarray | None) -> np.ndarray:
        """Probability of each byte string's own bit at this depth, given that of the next depth.

        A context that was never seen predicts as the shorter one does (NaN stands for that).
        """
        total = self.n0 + self.n1
        own = (np.where(self.ones, self.n1[self.at], self.n0[self.at]) + 0.5) / (total[self.at] + 1)
        if deeper is None:
            return np.where(total[self.at] > 0, own, np.nan)
        stop = np.exp(self.own - self.log - math.log(2))[self.at]
        mix = stop * own + (1 - stop) * np.where(np.isnan(deeper), own, deeper)
        return np.where(total[self.at] > 0, mix, np.nan)


def _levels(keys: np.ndarray, counts: np.ndarray, bit: int) -> list[_Level]:
    """Levels from depth ``_TOP`` to ``DEPTH`` with their weighted probabilities."""
    levels = [_Level(keys, counts, depth, bit) for depth in range(_TOP, DEPTH + 1)]
    for upper, lower in zip(levels[-2::-1], levels[:0:-1], strict=True):
        upper.add_children(lower)
    return levels


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes first and so on, which compresses well for sorted or small ones."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(content: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed arrays of a column in one, and where each starts."""
    arrays = [_unpacked(c, kind) for c in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *arrays]), np.cumsum([0, *map(len, arrays)])


def _questions(texts: pa.ChunkedArray, shards: int, trained: pa.ChunkedArray | None = None) -> list[tuple]:
    """(words?, keys, counts, shard offsets) for the byte strings and for the words of a block.

    Keys are distinct and sorted by shard: byte strings by their two nearest
    context bytes, words by value.  Counts are those of the trained texts.
    """
    keys, counts = ([], []), ([], [])
    row = 0
    for chunk in texts.chunks:
        for part in row_slices(chunk, SLICE_TEXT):
            strings, ends, words, rows = byte_strings(part)
            learnt = None if trained is None else np.asarray(
                trained.slice(row, len(part)).cast(pa.int8()).combine_chunks()).astype(bool)
            row += len(part)
            for k, (values, offsets) in enumerate(((strings, ends), (words, rows))):
                if learnt is None:
                    keys[k].append(distinct(values))
                    continue
                use = np.repeat(learnt, np.diff(offsets))
                found, times = np.unique(values[use], return_counts=True)
                other = distinct(values[~use])
                keys[k].extend((found, other))
                counts[k].extend((times, np.zeros(len(other), np.int64)))
    out = []
    for k in (0, 1):
        flat = np.concatenate([np.zeros(0, _U), *keys[k]])
        if trained is None:
            found, times = distinct(flat), None
        else:
            found, at = np.unique(flat, return_inverse=True)
            times = np.bincount(at, np.concatenate([np.zeros(0), *counts[k]]), minlength=len(found)).astype(np.uint32)
        if k:
            shard = ((found >> _U(32)) * _U(shards)) >> _U(32)
        else:
            shard = mix(found >> _U(8 * (DEPTH + 1 - _TOP))) % _U(shards)
            order = np.argsort(shard, kind="stable")
            found, shard, times = found[order], shard[order], None if times is None else times[order]
        out.append((bool(k), found, times, np.searchsorted(shard, np.arange(shards + 1).astype(_U))))
    return out


def _top_table(asked: DataFrame) -> dict[int, tuple[float, float, float]]:
    """Zeros, ones and weight of stopping for the nodes with no or one context byte (65,792 at most)."""

    def tops(table: pa.Table) -> pa.Table:
        keys, at = np.unique(_joined(table["keys"], _U)[0], return_inverse=True)
        counts = np.bincount(at, _joined(table["counts"], np.uint32)[0], minlength=len(keys))
        out = []
        for bit in range(8):
            level = _levels(keys, counts, bit)[0]
            nearest = (level.nodes >> _U(16)) << _U(8) | (level.nodes & _U(255))
            found, at = np.unique(nearest, return_inverse=True)
            out.append([found, *(np.bincount(at, x, minlength=len(found)) for x in (level.n0, level.n1, level.log))])
        node, n0, n1, log = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"node": node.view(np.int64), "n0": n0, "n1": n1, "below": log})

    rows = (asked.groupBy("shard").applyInArrow(tops, "node long, n0 double, n1 double, below double")
            .groupBy("node").agg(F.sum("n0"), F.sum("n1"), F.sum("below")).toPandas().to_numpy(dtype=float))
    table = {}
    for depth in (1, 0):
        own = _estimated(rows[:, 1], rows[:, 2])
        log = _weighted(own, rows[:, 3])
        for node, n0, n1, stop in zip(rows[:, 0].astype(int), rows[:, 1], rows[:, 2],
                                      np.exp(own - log - math.log(2)), strict=True):
            table[int(node) + (depth << 16)] = (n0, n1, stop)
        nodes, at = np.unique(rows[:, 0].astype(int) & 255, return_inverse=True)
        rows = np.column_stack([nodes, *(np.bincount(at, x, minlength=len(nodes))
                                         for x in (rows[:, 1], rows[:, 2], log))])
    return table


def _string_scores(keys: np.ndarray, counts: np.ndarray, known: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each byte string of a shard after the others."""
    total = np.zeros(len(keys))
    nearest = (keys >> _U(8 * DEPTH)).astype(np.int64)
    for bit in range(8):
        levels = _levels(keys, counts, bit)
        p = None
        for level in levels[::-1]:
            p = level.mixed(p)
        prefix = (_U(1 << bit) | ((keys & _U(255)) >> _U(8 - bit))).astype(np.int64)
        for depth, node in ((1, (nearest << 8 | prefix) + (1 << 16)), (0, prefix)):
            n0, n1, stop = top[np.searchsorted(known, node)].T
            own = (np.where(levels[0].ones, n1, n0) + 0.5) / (n0 + n1 + 1)
            mixed = np.where(np.isnan(p), own, stop * own + (1 - stop) * p)
            p = np.where((n0 + n1 > 0) | (depth == 0), mixed, np.nan)
        total += np.log10(p)
    return total


def text_scores(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text",
                smoothing: float = 0.1) -> DataFrame:
    """Log10 probability of every whole text under the model and under word counts.

    ``trained`` marks the rows to learn from.  Returns, per row: the id,
    ``trained``, n_tokens (words and one end), n_known (tokens that training
    texts have), train_tokens, base_score (independent words, ``smoothing``
    added to each count), score (the byte model) and bits_per_byte.

    Null texts count as empty and have an end only.  Repeated rows count as
    often as they occur.  Without training rows every bit has probability one half.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(trained, F.lit(False)).alias("trained"))
    size, ends = docs.agg(F.sum(F.octet_length("text")), F.count_if("trained")).first()
    blocks = max(1, -(-(size or 0) // BLOCK_TEXT))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        rows = [(words, shard, _packed(keys[a:b]), _packed(counts[a:b]))
                for words, keys, counts, cuts in _questions(table["text"], blocks, table["trained"])
                for shard, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)) if a < b]
        words, shard, keys, counts = zip(*rows, strict=True)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()), "words": words,
                         "shard": pa.array(shard, pa.int32()), "keys": keys, "counts": counts})

    asked = written(docs.groupBy("block").applyInArrow(
        ask, "block int, words boolean, shard int, keys binary, counts binary"), "block-strings")
    top = _top_table(asked.where("not words"))
    known = np.array(sorted(top), dtype=np.int64)
    values = np.array([top[k] for k in known.tolist()]).reshape(-1, 3)

    def answer(table: pa.Table) -> pa.Table:
        flat, cuts = _joined(table["keys"], _U)
        keys, at = np.unique(flat, return_inverse=True)
        counts = np.bincount(at, _joined(table["counts"], np.uint32)[0], minlength=len(keys))
        words = table["words"][0].as_py()
        result = (counts.astype(np.uint32) if words else
                  _string_scores(keys, counts, known, values).astype(np.float32))
        return pa.table({
            "block": table["block"], "words": table["words"], "shard": table["shard"],
            "answer": [_packed(result[at[a:b]]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)],
            "tokens": [int(counts.sum())] * len(table), "distinct": [int((counts > 0).sum())] * len(table)})

    answers = written(asked.groupBy("words", "shard").applyInArrow(
        answer, "block int, words boolean, shard int, answer binary, tokens long, distinct long"), "block-answers")
    sums = (answers.where("words").groupBy("shard").agg(F.max("tokens").alias("t"), F.max("distinct").alias("d"))
            .agg(F.sum("t"), F.sum("d")).first())
    tokens, distinct = (sums[0] or 0) + ends, (sums[1] or 0) + (ends > 0)
    whole = math.log10(tokens + smoothing * (distinct + 1))

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("shard")
        (_, strings, _, _), (_, words, _, _) = _questions(left["text"], blocks)
        logs = _joined(right.filter(pc.invert(right["words"]))["answer"], np.float32)[0].astype(np.float64)
        counts = _joined(right.filter(right["words"])["answer"], np.uint32)[0]
        order = np.argsort(strings)
        strings, logs = strings[order], logs[order]
        out = []
        for chunk in left.to_batches():
            row = 0
            for part in row_slices(chunk.column("text"), SLICE_TEXT):
                own, at, own_words, rows = byte_strings(part)
                score = np.add.reduceat(logs[np.searchsorted(strings, own)], at[:-1])
                times = counts[np.searchsorted(words, own_words)]
                sums = np.concatenate(([0], np.cumsum(np.log10(times + smoothing) - whole)))[rows]
                seen = np.concatenate(([0], np.cumsum(times > 0)))[rows]
                out.append(pa.table({
                    "id": chunk.column("id").slice(row, len(part)),
                    "trained": chunk.column("trained").slice(row, len(part)),
                    "n_tokens": np.diff(rows) + 1, "n_known": np.diff(seen) + (ends > 0),
                    "train_tokens": np.full(len(part), tokens),
                    "base_score": np.diff(sums) + math.log10(ends + smoothing) - whole, "score": score,
                    "bits_per_byte": -score / math.log10(2) / np.diff(at)}))
                row += len(part)
        return pa.concat_tables(out)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.groupBy("block").cogroup(answers.select("block", "words", "shard", "answer").groupBy("block")).applyInArrow(
        scored, f"id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double, bits_per_byte double").withColumnRenamed("id", id_col)
