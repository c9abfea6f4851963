"""Text quality by a factorisation machine.

Features are hashed words, structure statistics (symbols, repetition, word
and line lengths) and numeric metadata columns.  Every pair of features
interacts through low-rank factors; the sum over all pairs is had in linear
time as half of (square of the sum) minus (sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.learning import Rows, collected_rows, descend, distinct_buckets, sigmoid
from cohortlab.llm.words import row_slices, text_bytes, word_hashes, word_spans

WORD_BITS = 13
FACTORS = 4
TRAINING_ROWS = 4000
_STRUCTURE = 11

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_PLAIN = np.array([b > 127 or chr(b).isalnum() or chr(b) in " \n\r\t.,;:'\"-?()" for b in range(256)])


def _structure(texts: pa.Array, hashes: np.ndarray, rows: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, all between about 0 and 3."""
    data, offsets = text_bytes(texts)
    length, words = np.diff(offsets), np.diff(rows)

    def among(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marks)))
        return sums[ends[1:]] - sums[ends[:-1]]

    starts, ends, _ = word_spans(data, offsets)
    size = ends - starts
    repeats = np.concatenate(([False], hashes[1:] == hashes[:-1])) if len(hashes) else np.zeros(0, bool)
    odd_end = ~_PLAIN[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    n, w = np.maximum(length, 1), np.maximum(words, 1)
    lines = among(data == 10, offsets) + 1
    return np.stack([
        among(_UPPER[data], offsets) / n, among(_DIGIT[data], offsets) / n, 3 * among(~_PLAIN[data], offsets) / n,
        among(odd_end, rows) / w, among(repeats, rows) / w, distinct / w, among(size, rows) / w / 10,
        among(size == 1, rows) / w, np.log1p(words) / 5, np.log1p(words / lines) / 5,
        np.ones(len(texts))], axis=1)


def _features(texts: pa.Array, metadata: list[pa.Array]) -> Rows:
    """Words share one unit of weight per text, so that long texts don't drown their structure."""
    hashes, rows = word_hashes(texts)
    buckets, ends = distinct_buckets(hashes, np.repeat(np.arange(len(texts)), np.diff(rows)), len(texts), WORD_BITS)
    numbers = [np.sign(x) * np.log1p(np.abs(x)) / 10 for x in (
        np.nan_to_num(np.asarray(pc.fill_null(pc.cast(m, pa.float64()), 0.0)), posinf=0, neginf=0) for m in metadata)]
    dense = np.column_stack([_structure(texts, hashes, rows, np.diff(ends)), *numbers])
    count, width = len(texts), dense.shape[1]
    sizes = np.diff(ends)
    starts = np.concatenate(([0], np.cumsum(sizes + width)))
    index, value = np.empty(starts[-1], np.int64), np.empty(starts[-1])
    place = np.arange(len(buckets)) + np.repeat(np.arange(count) * width, sizes)
    index[place], value[place] = buckets, np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    tail = (starts[1:, None] - width + np.arange(width)).ravel()
    index[tail], value[tail] = np.tile((1 << WORD_BITS) + np.arange(width), count), dense.ravel()
    return Rows(index, value, starts)


@dataclass
class FactorisationMachine:
    """``linear`` has a weight and ``factors`` a low-rank vector for each feature."""

    linear: np.ndarray
    factors: np.ndarray
    bias: float

    def margin(self, rows: Rows) -> np.ndarray:
        pairs = sum(rows.dot(f) ** 2 - rows.dot(f * f, squared=True) for f in self.factors)
        return self.bias + rows.dot(self.linear) + pairs / 2


def _fit(rows: Rows, labels: np.ndarray, features: int, seed: int = 7) -> FactorisationMachine:
    size, rate = FACTORS + 1, (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(rate / (1 - rate)))
    decay = np.full(features, 3e-3)
    decay[1 << WORD_BITS:] = 1e-5

    def gradient(flat: np.ndarray) -> np.ndarray:
        w = flat.reshape(size, features)
        sums = [rows.dot(f) for f in w[1:]]
        pairs = sum(s ** 2 - rows.dot(f * f, squared=True) for s, f in zip(sums, w[1:], strict=True)) / 2
        error = (sigmoid(bias + rows.dot(w[0]) + pairs) - labels) / max(1, len(labels))
        squares = np.bincount(rows.index, error[rows.row] * rows.value ** 2, minlength=features)
        parts = [rows.back(error, features)] + [
            rows.back(error * s, features) - f * squares for s, f in zip(sums, w[1:], strict=True)]
        return (np.stack(parts) + decay * w).ravel()

    start = np.random.default_rng(seed).normal(0, 0.05, (size, features))
    start[0] = 0
    w = descend(gradient, start.ravel(), steps=150, rate=0.1).reshape(size, features)
    return FactorisationMachine(w[0], w[1:], bias)


def fit_quality(rows: DataFrame, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Train on rows (text, label 0 or 1, metadata columns); the caller bounds their number.

    Null texts count as empty and null metadata as 0.  Without rows, every score is one half.
    """
    at = [rows.columns.index(c) for c in metadata]
    sparse, labels = collected_rows(rows, lambda b: _features(b.column(0), [b.column(i) for i in at]))
    return _fit(sparse, labels.astype(float), (1 << WORD_BITS) + _STRUCTURE + len(metadata))


def quality_score(text: Column | str, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> Column:
    """Probability that a text is of good quality, from the whole text; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        out, row = [np.zeros(0)], 0
        for part in row_slices(texts):
            out.append(sigmoid(model.margin(_features(part, [n.slice(row, len(part)) for n in numbers]))))
            row += len(part)
        return pa.array(np.concatenate(out))

    return score(text, *metadata)
