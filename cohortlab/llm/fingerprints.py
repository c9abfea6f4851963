"""Document fingerprints: the k smallest hashes of a text's word shingles.

The fingerprint of a whole is the k smallest of its parts' values, so it can be
built in pieces.  Two fingerprints estimate how far their texts resemble or
contain each other, and one estimates its number of distinct shingles.  A text
with fewer than k shingles has all of them in its fingerprint, and the
estimates are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import row_slices, shingle_sets

SIZE = 256
_BITS = 48
#: Small ranges of ids that each part of the ordered texts is made of.
PARTS_OF_RANGE = 16


def sketches(texts: pa.Array, size: int = SIZE) -> list[np.ndarray]:
    """Ascending bottom-k values (48 bits) of each text; null texts count as empty and have none."""
    return [s[:size] >> np.uint64(64 - _BITS) for part in row_slices(texts) for s in shingle_sets(part)]


def to_text(values: np.ndarray) -> str:
    """A fingerprint as a string of eight characters per value."""
    return base64.b64encode(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    six = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.hstack((np.zeros((len(six), 2), np.uint8), six)).view(">u8").ravel().astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the union of two shingle sets that both have; 1 for two empty texts."""
    union = merge(a, b, size)
    shared = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(union, shared, assume_unique=True).mean()) if len(union) else 1.0


def distinct_count(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0 ** _BITS / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_count(merge(a, b, size), size) / distinct_count(a, size))


def fingerprint(text: Column | str) -> Column:
    """Fingerprint string of a text column; null and empty texts give an empty string."""

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array([to_text(s) for s in sketches(texts)], pa.string())

    return made(text)


def merged_fingerprints(parts: DataFrame, by: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint (``by``, ``column``) for all parts of each group.

    Only values, never texts, are shuffled, and each task keeps the smallest
    of a group before they meet.  Null fingerprints count as empty.
    """

    @F.arrow_udf("array<string>")
    def values(texts: pa.Array) -> pa.Array:
        return pa.array([[t[i:i + 8] for i in range(0, len(t or ""), 8)] for t in texts.to_pylist()],
                        pa.list_(pa.string()))

    from pyspark.sql import Window

    # Eight characters decode to a big-endian number, so their bytes sort as the values do.
    each = parts.select(by, F.explode(values(column)).alias("v")).distinct()
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.unbase64("v")))
    kept = each.withColumn("rank", rank).where(F.col("rank") <= SIZE)
    lists = kept.groupBy(by).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "v"))),
                                                          lambda x: x["v"]), "").alias(column))
    return parts.select(by).distinct().alias("g").join(
        lists.alias("l"), F.col(f"g.{by}").eqNullSafe(F.col(f"l.{by}")), "left").select(
        f"g.{by}", F.coalesce(f"l.{column}", F.lit("")).alias(column))


def _cuts(keyed: DataFrame, ranges: int) -> list[tuple[int, int]]:
    """First and last key of each of about ``ranges`` parts with as many bytes of text, in order.

    The keys are first cut into many small ranges of equal row counts, which
    are then joined by their bytes, so long texts don't pile up in one part.
    """
    small = ranges * PARTS_OF_RANGE
    bounds = keyed.agg(F.percentile_approx("key", [i / small for i in range(1, small)], 10_000)).first()[0]
    bounds = np.unique(np.array(bounds or [], dtype=np.int64))

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy()).astype(np.int32))

    rows = (keyed.groupBy(place("key").alias("place"))
            .agg(F.min("key"), F.max("key"), F.sum(F.octet_length("text") + 64)).orderBy("place").collect())
    if not rows:
        return []
    middle = np.cumsum([r[3] for r in rows]) - np.array([r[3] for r in rows]) / 2
    part = (middle * ranges / max(1, sum(r[3] for r in rows))).astype(int)
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return [(rows[i][1], rows[j - 1][2]) for i, j in zip(starts, [*starts[1:], len(rows)], strict=True)]


def _with_next_rows(docs: DataFrame, ranges: int) -> DataFrame:
    """(part, key, text, extra) sorted within partitions; each part ends with the first row of the next.

    So each row's successor in id order lies beside it, and no order over all
    rows is needed in one place.
    """
    text = F.coalesce("text", F.lit(""))
    no_id = F.lit(-(1 << 63)) + F.pmod(F.xxhash64(text), F.lit(1 << 40))
    keyed = docs.select(F.coalesce("id", no_id).alias("key"), "id", text.alias("text"))
    parts = _cuts(keyed, ranges)
    if not parts:
        return keyed.select(F.lit(0).alias("part"), "id", "key", "text", F.lit(False).alias("extra"))
    lasts = np.array([last for _, last in parts[:-1]], dtype=np.int64)

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(lasts, keys.to_numpy()).astype(np.int32))

    before = keyed.sparkSession.createDataFrame(
        [((i or len(parts)) - 1, first) for i, (first, _) in enumerate(parts)], "part int, key long")
    extra = (keyed.join(F.broadcast(before), "key").groupBy("part", "key")  # one row per part
             .agg(F.min("text").alias("text"), F.min("id").alias("id")))
    return (keyed.select(part_of("key").alias("part"), "id", "key", "text", F.lit(False).alias("extra"))
            .union(extra.select("part", "id", "key", "text", F.lit(True)))
            .repartitionById(len(parts), "part").sortWithinPartitions("part", "extra", "key", "text"))


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    ranges: int | None = None) -> DataFrame:
    """How well fingerprints notice an edit: each text against itself with its second half replaced.

    The last ``floor(n / 2)`` of a text's n characters give way to the first as
    many (or all) of the next row's text in ascending id order; the last row is
    followed by the first.  Returns the id, n_chars, edited_sha256, both
    fingerprints, and the resemblance to the edited and to the next text.

    Null texts count as empty; rows without an id come first, in an order set by
    their texts' hashes (ids within 2**40 of the smallest 64-bit number may lie
    among them); rows with the same id follow each other in the order of their texts.  A single row is its
    own successor.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = _with_next_rows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                              ranges)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            row = 0
            for texts in row_slices(batch.column(3)):
                ids, extra = (batch.column(i).slice(row, len(texts)).to_pylist() for i in (1, 4))
                row += len(texts)
                rows = list(zip(ids, extra, texts.to_pylist(), sketches(texts), strict=True))
                rows = rows if last is None else [last, *rows]
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:], strict=True) if not a[1]]
                edited = [a[2][:len(a[2]) - len(a[2]) // 2] + b[2][:len(a[2]) // 2] for a, b in pairs]
                changed = sketches(pa.array(edited, pa.string()))
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([a[0] for a, _ in pairs], pa.int64()),
                    "n_chars": pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    "fingerprint": pa.array([to_text(a[3]) for a, _ in pairs], pa.string()),
                    "edited_fingerprint": pa.array([to_text(c) for c in changed], pa.string()),
                    "near_edited": pa.array([resemblance(a[3], c) for (a, _), c in zip(pairs, changed, strict=True)],
                                            pa.float64()),
                    "near_next": pa.array([resemblance(a[3], b[3]) for a, b in pairs], pa.float64())})

    return ordered.select("part", "id", "key", "text", "extra").mapInArrow(
        compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double").withColumnRenamed("id", id_col)
