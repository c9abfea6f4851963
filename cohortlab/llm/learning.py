"""What the text classifiers share: bounded training samples, sparse rows, a small optimiser."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rows:
    """Sparse feature rows: ``index`` and ``value`` of all entries in a row, and where each row starts."""

    def __init__(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray):
        self.index, self.value, self.starts = index, value, starts
        self.row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def dot(self, weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Sum of each row's entries (or their squares) times the weights of their features."""
        values = self.value ** 2 if squared else self.value
        return np.bincount(self.row, weights[self.index] * values, minlength=len(self))

    def back(self, errors: np.ndarray, features: int) -> np.ndarray:
        """Gradient of ``dot`` for given row errors."""
        return np.bincount(self.index, errors[self.row] * self.value, minlength=features)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float,
            l1: np.ndarray | float = 0.0) -> np.ndarray:
    """Adam with a falling rate; ``l1`` shrinks weights towards zero after each step."""
    w, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(w)
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        pace = rate * (1 - step / (steps + 1)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w = w - pace * m / (1 - 0.9 ** step)
        w = np.sign(w) * np.maximum(np.abs(w) - pace * l1, 0)
    return w


def labelled_sample(rows: DataFrame, most_rows: int) -> DataFrame:
    """About ``most_rows`` rows at most, chosen by a hash of all columns, so a run can be repeated."""
    total = rows.count()
    if total <= most_rows:
        return rows
    share = int((1 << 20) * most_rows / total)
    return rows.where(F.pmod(F.xxhash64(F.lit(17), *rows.columns), F.lit(1 << 20)) < share).limit(most_rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   most_rows: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """(text, label) of a bounded sample of labelled ids; the sample is broadcast, so texts are not shuffled.

    An id with several labels counts by their mean, rounded; null labels and ids are left out.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col)
              .agg(F.round(F.avg(label_col)).cast("int").alias("_label")))
    chosen = labelled_sample(chosen, most_rows)
    return (docs.select(id_col, F.col(text_col).alias("text"), *extra).join(F.broadcast(chosen), id_col)
            .select("text", F.col("_label").alias("label"), *extra))


def collected_rows(sample: DataFrame, features: Callable[[pa.RecordBatch], Rows]) -> tuple[Rows, np.ndarray]:
    """Feature rows and labels of a bounded sample, made by executors; ``sample`` has a column ``label``."""
    at = sample.columns.index("label")

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch)
            starts = pa.array(rows.starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(at), pa.ListArray.from_arrays(starts, pa.array(rows.index.astype(np.int32))),
                 pa.ListArray.from_arrays(starts, pa.array(rows.value.astype(np.float32)))],
                ["label", "index", "value"])

    kind = sample.schema["label"].dataType.simpleString()
    table = sample.mapInArrow(made, f"label {kind}, index array<int>, value array<float>").toArrow()
    lengths = np.array([len(x) for x in table["index"]], dtype=np.int64)
    flat = [np.concatenate([np.zeros(0, kind), *(np.asarray(c.flatten()) for c in table[name].chunks)])
            for name, kind in (("index", np.int64), ("value", np.float64))]
    return (Rows(flat[0].astype(np.int64), flat[1], np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)),
            np.array(table["label"].to_pylist()))


def distinct_buckets(hashes: np.ndarray, row: np.ndarray, rows: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of the hashes of each row (in one array), and row offsets into them."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    found = (keys >> np.uint64(bits)).astype(np.int64)
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), np.searchsorted(found, np.arange(rows + 1))
