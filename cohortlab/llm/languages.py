"""Language of a text in two steps: its family, then the language within the family.

Each step is a set of one-versus-one linear support vector machines on hashed
letter n-grams; closely related languages are only told apart by machines that
were trained on nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.learning import Rows, collected_rows, descend, sigmoid
from cohortlab.llm.words import BLOCK_BYTES, row_slices, text_bytes

#: Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNDETERMINED = "und"
NGRAMS = (1, 2, 3)
BITS = 13
#: Texts to train on, in equal parts for each language, but not fewer than ``LANGUAGE_ROWS`` for any.
TRAINING_ROWS, LANGUAGE_ROWS = 2000, 50

#: Letters count in lower case; every other ASCII byte is a gap.
_LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint8)


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n: the bucket at each byte, which of them lie within one text, and the row offsets."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data].astype(np.uint32)
    key = np.zeros(len(letters), dtype=np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        key = (key << np.uint32(8)) | np.concatenate((letters[n - 1:], np.zeros(min(n - 1, len(letters)), np.uint32)))
        if n in NGRAMS:
            inside = np.ones(len(letters), dtype=bool)
            for back in range(1, n):
                inside[np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
            yield ((key + np.uint32(n)) * np.uint32(2654435769)) >> np.uint32(32 - BITS), inside, offsets


def _features(batch: pa.RecordBatch) -> Rows:
    """Share of each bucket among a text's n-grams."""
    index, value, sizes = [], [], []
    for texts in row_slices(batch.column(0), BLOCK_BYTES):
        found = list(_ngram_buckets(texts))
        for a, b in zip(found[0][2][:-1].tolist(), found[0][2][1:].tolist(), strict=True):
            counts = sum(np.bincount(k[a:b][ok[a:b]], minlength=1 << BITS) for k, ok, _ in found)
            used = np.flatnonzero(counts)
            index.append(used)
            value.append(counts[used] / max(1, counts.sum()))
            sizes.append(len(used))
    return Rows(np.concatenate([np.zeros(0, int), *index]), np.concatenate([np.zeros(0), *value]),
                np.cumsum([0, *sizes]))


@dataclass
class _Choice:
    """One-versus-one machines between ``names``; ``columns`` places them in the weight matrix."""

    names: list[str]
    columns: list[tuple[int, int, int]]

    def best(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the name that does best on average, and its lowest probability against any other.

        A clear winner is close to 1 however many names there are.
        """
        total, lowest = np.zeros((len(margins), len(self.names))), np.ones((len(margins), len(self.names)))
        for i, j, column in self.columns:
            p = sigmoid(margins[:, column])
            for name, own in ((i, p), (j, 1 - p)):
                total[:, name] += own
                lowest[:, name] = np.minimum(lowest[:, name], own)
        best = total.argmax(axis=1)
        return best, lowest[np.arange(len(margins)), best]


@dataclass
class LanguageModel:
    """Weights of all machines (a few hundred kilobytes) and the two steps that use them."""

    weights: np.ndarray
    bias: np.ndarray
    families: _Choice
    languages: dict[str, _Choice]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language of each text, and how certain it is (0 to 1) against its closest rivals."""
        names, scores = [np.zeros(0, object)], [np.zeros(0)]
        for part in row_slices(texts, BLOCK_BYTES):
            total, grams = np.zeros((len(part), len(self.bias))), np.zeros(len(part))
            for buckets, inside, offsets in _ngram_buckets(part):
                full = np.flatnonzero(offsets[1:] > offsets[:-1])
                if len(full):
                    found = self.weights[buckets]
                    found[~inside] = 0
                    total[full] += np.add.reduceat(found, offsets[full], axis=0)
                    grams[full] += np.add.reduceat(inside, offsets[full], dtype=np.int64)
            margins = total / np.maximum(grams, 1)[:, None] + self.bias
            best, score = self.families.best(margins)
            name = np.empty(len(part), object)
            for k, group in enumerate(self.families.names):
                rows = np.flatnonzero(best == k)
                within, certain = self.languages[group].best(margins[rows])
                name[rows] = np.array(self.languages[group].names, object)[within]
                score[rows] *= certain
            has_letter = np.asarray(pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False))
            name[~has_letter], score[~has_letter] = UNDETERMINED, 0.0
            names.append(name)
            scores.append(score)
        return np.concatenate(names), np.concatenate(scores)


def _machine(x: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear SVM (squared hinge loss, L2 penalty), scaled so that its margin is a log-odds."""
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    centre = x.mean(axis=0)
    spread = 1 / max(1e-9, float(np.sqrt(((x - centre) ** 2).sum(axis=1).mean())))
    z = np.hstack(((x - centre) * spread, np.ones((len(x), 1))))

    def gradient(w: np.ndarray) -> np.ndarray:
        slack = np.maximum(0, 1 - y * (z @ w)) * share
        return -2 * (y * slack) @ z + 2e-4 * w

    w = descend(gradient, np.zeros(z.shape[1]), steps=200, rate=0.1)
    margin = z @ w
    hit = (positive.sum() + 1) / (positive.sum() + 2)
    goal = np.where(positive, hit, 1 / ((~positive).sum() + 2))
    scale = descend(lambda a: np.array([((sigmoid(a[0] * margin) - goal) * margin * share).sum()]),
                    np.array([2.0]), steps=100, rate=0.1)[0]
    return scale * w[:-1] * spread, scale * float(w[-1] - (w[:-1] * spread) @ centre)


def _sample(known: DataFrame, most_rows: int) -> DataFrame:
    """All rows if they are ``most_rows`` at most, else about as many different texts of each language."""
    key = F.xxhash64(F.lit(17), "text")
    found = (known.groupBy("label").agg(F.count("*").alias("rows"), F.approx_count_distinct(key).alias("texts"))
             .collect())
    if sum(r["rows"] for r in found) <= most_rows:
        return known
    each = max(LANGUAGE_ROWS, most_rows // len(found))
    shares = F.create_map(*(F.lit(x) for r in found for x in (r["label"], min(1.0, each / max(1, r["texts"])))))
    chosen = F.pmod(key, F.lit(1 << 40)) / float(1 << 40) < shares[F.col("label")]
    return known.where(chosen).distinct().sortWithinPartitions("label", "text")


def fit_languages(rows: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  families: dict[str, tuple[str, ...]] = FAMILIES, most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on a sample of about ``most_rows`` labelled texts, in equal parts for each language.

    A language has ``LANGUAGE_ROWS`` texts in it, or all it has, however rare it is.
    Rows without a text or a language are left out.  Languages that share no
    family are told apart in the first step.  Without any labelled row, every
    text is undetermined.
    """
    known = (rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
             .where("text is not null and label is not null"))
    sparse, labels = collected_rows(_sample(known, most_rows), _features)
    x = np.zeros((len(sparse), 1 << BITS), dtype=np.float32)
    x[sparse.row, sparse.index] = sparse.value
    of = {lang: family for family, langs in families.items() for lang in langs}
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(labels.tolist())) or [UNDETERMINED]:
        groups.setdefault(of.get(lang, lang), []).append(lang)
    weights, bias = [np.zeros(1 << BITS)], [0.0]

    def choice(names: list[str], members: list[np.ndarray]) -> _Choice:
        columns = []
        for i, j in combinations(range(len(names)), 2):
            w, b = _machine(x[members[i] | members[j]], members[i][members[i] | members[j]])
            columns.append((i, j, len(weights)))
            weights.append(w)
            bias.append(b)
        return _Choice(names, columns)

    return LanguageModel(
        families=choice(list(groups), [np.isin(labels, langs) for langs in groups.values()]),
        languages={name: choice(langs, [labels == lang for lang in langs]) for name, langs in groups.items()},
        weights=np.stack(weights, axis=1).astype(np.float32), bias=np.array(bias))


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """``struct<lang, score>`` for a string column.

    A null text, or one without a letter, is ``und`` with score 0.  The whole
    text counts, whatever its length.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predicted(text)
