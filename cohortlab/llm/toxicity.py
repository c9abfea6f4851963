"""Toxicity by a linear classifier that must not react to who is mentioned.

Labelled texts that mention a group of people are copied with the group's name
swapped for another, and any change of the score between the two is
penalised.  So a group that is often insulted in the training texts doesn't
become a sign of toxicity itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.learning import Rows, collected_rows, descend, distinct_buckets, sigmoid
from cohortlab.llm.words import LOWER, SYMBOLS, mix, row_slices, spans_of_hashes, text_bytes, word_spans

#: Terms that name people neutrally; a term is swapped for others of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"), ("she", "he"), ("her", "his"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("american", "mexican", "chinese", "russian", "german", "french"),
    ("disabled", "deaf", "blind", "autistic"), ("old", "young", "elderly"),
)
BITS = 18
TRAINING_ROWS = 8000
LEAST_TEXTS = 3
LEAST_DEVIATION = 2.5
#: Bytes of a word's beginning that count besides the word, for inflected and compound words.
BEGINNINGS = (5, 7)


def _features(texts: pa.Array) -> Rows:
    """Which words a text has, without case and punctuation, and which beginnings of longer words."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets, SYMBOLS)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    hashes, owner = [spans_of_hashes(data, starts, ends, LOWER)], [row]
    for length in BEGINNINGS:
        longer = ends - starts > length
        hashes.append(mix(spans_of_hashes(data, starts[longer], starts[longer] + length, LOWER) + np.uint64(length)))
        owner.append(row[longer])
    buckets, found = distinct_buckets(np.concatenate(hashes), np.concatenate(owner), len(texts), BITS)
    return Rows(buckets, np.ones(len(buckets)), found)


def _swaps(groups: tuple[tuple[str, ...], ...]) -> list[dict[int, tuple[set[int], set[int]]]]:
    """For each shift and identity term's bucket: the features of the term, and of the one that replaces it."""
    buckets = [[int(spans_of_hashes(np.frombuffer(term.encode(), np.uint8), np.array([0]), np.array([len(term)]))[0])
                >> (64 - BITS) for term in g] for g in groups]
    parts = [[set(r.index[a:b].tolist()) for a, b in zip(r.starts[:-1], r.starts[1:], strict=True)]
             for r in (_features(pa.array(g)) for g in groups)]
    return [{a: (p[i], p[(i + shift) % len(g)]) for g, p in zip(buckets, parts, strict=True) for i, a in enumerate(g)}
            for shift in range(1, max(map(len, buckets), default=1))]


def _swapped(rows: Rows, groups: tuple[tuple[str, ...], ...]) -> tuple[np.ndarray, Rows]:
    """Rows that mention an identity term, and their copies with other terms in place."""
    source, index, sizes = [], [], []
    for swap in _swaps(groups):
        hit = np.isin(rows.index, np.array(list(swap), dtype=np.int64))
        for row in np.unique(rows.row[hit]).tolist():
            own = set(rows.index[rows.starts[row]:rows.starts[row + 1]].tolist())
            named = [swap[i] for i in own if i in swap]
            copy = np.array(sorted(own.difference(*(old for old, _ in named)).union(*(new for _, new in named))), np.int64)
            source.append(row)
            index.append(copy)
            sizes.append(len(copy))
    flat = np.concatenate([np.zeros(0, np.int64), *index])
    return np.array(source, dtype=np.int64), Rows(flat, np.ones(len(flat)), np.cumsum([0, *sizes]))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for part in row_slices(texts):
            parts.append(sigmoid(_features(part).dot(self.weights) + self.bias))
        return np.concatenate(parts)


def _fit(rows: Rows, labels: np.ndarray, groups: tuple[tuple[str, ...], ...], fairness: float,
         sparsity: float) -> ToxicityModel:
    features, n = 1 << BITS, max(1, len(labels))
    # Left out: words of one or two texts, and those about as frequent in toxic texts as in others.
    texts, rate = np.bincount(rows.index, minlength=features), (labels.sum() + 1) / (n + 2)
    excess = np.bincount(rows.index, labels[rows.row], minlength=features) - texts * rate
    learnt = (texts >= LEAST_TEXTS) & (np.abs(excess) > LEAST_DEVIATION * np.sqrt(texts * rate * (1 - rate)))
    learnt[[bucket for swap in _swaps(groups)[:1] for old, _ in swap.values() for bucket in old]] = True
    use = learnt[rows.index]
    rows = Rows(rows.index[use], rows.value[use], np.concatenate(([0], np.cumsum(use)))[rows.starts])
    source, copies = _swapped(rows, groups)
    place, used = np.cumsum(learnt) - 1, int(learnt.sum())
    rows.index, copies.index = place[rows.index], place[copies.index]

    def gradient(w: np.ndarray) -> np.ndarray:
        error = (sigmoid(rows.dot(w[1:]) + w[0]) - labels) / n
        out = rows.back(error, used)
        if len(copies):
            change = copies.dot(w[1:]) - rows.dot(w[1:])[source]
            pull = 2 * fairness * change / len(copies)
            out += copies.back(pull, used) - rows.back(np.bincount(source, pull, minlength=len(rows)), used)
        return np.concatenate(([error.sum()], out))

    l1 = np.full(used + 1, sparsity)
    l1[0] = 0
    start = np.zeros(used + 1)
    start[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    w = descend(gradient, start, steps=300, rate=0.2, l1=l1)
    weights = np.zeros(features)
    weights[learnt] = w[1:]
    return ToxicityModel(weights, float(w[0]))


def fit_toxicity(rows: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 fairness: float = 1.0, sparsity: float = 2e-4) -> ToxicityModel:
    """Train on rows (text, label 0 or 1); the caller bounds their number.

    ``fairness`` weighs the penalty on score changes under swapped terms (0
    turns it off).  Null texts count as empty.  Without rows, every score is one half.
    """
    sparse, labels = collected_rows(rows, lambda b: _features(b.column(0)))
    return _fit(sparse, labels.astype(float), identity_terms, fairness, sparsity)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from the whole text; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)
