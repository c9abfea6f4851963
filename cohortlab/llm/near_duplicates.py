"""Near-duplicate documents by the first values of their shingle sets under one hash function.

Every document becomes the set of its distinct five-word shingles, hashed
once.  The values it retains for the index go into inverted lists; documents
that meet in a list are candidates, their retained values rule out most of those
that can't be similar, and the full sets confirm the rest.

Two things keep the lists short without losing a link:

- The retained values are the smallest under an order that puts frequent
  shingles (license lines, shared headers) last.  Two sets whose similarity
  is at least ``t`` must share one of the first ``n - ceil(t n) + 1`` values of
  either under any common order, so this choice only moves work.
- Links are wanted for their connected groups.  Each list first links its
  members to its most central one; only members that are still apart are then
  compared with the others, and only where the values that come before their
  first common one leave enough to share.  A group of thousands of edited
  copies costs about as many comparisons as it has members, not the square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.storage import hinted, written
from cohortlab.llm.words import SHINGLE_WORDS, row_slices, shingle_sets

COUNTED_VALUES = 16
FREQUENT_VALUES = 100_000
FREQUENT_ROWS = 50
_TWO, _LAST = np.uint64(2), np.uint64(1 << 62)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def frequent_shingles(texts: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      most: int = FREQUENT_VALUES, least_rows: int = FREQUENT_ROWS) -> np.ndarray:
    """Hashes of the most frequent shingles (``most`` at most), sorted.

    Counts the smallest values of every document, and any value that is
    repeated within a few megabytes of text.  They only order the index: a value that is
    missed costs time, not links.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, repeated = [], []
            for part in row_slices(batch.column(0), 1 << 23):
                sets = list(shingle_sets(part, shingle_words))
                if not sets:
                    continue
                heads += [s[:COUNTED_VALUES] for s in sets]
                values = np.sort(np.concatenate(sets))
                repeated.append(values[3:][values[3:] == values[:-3]])
            if heads:
                again = np.unique(np.concatenate(repeated))
                values, rows = np.unique(np.concatenate([*heads, again, again, again]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[rows > 1].view(np.int64)), pa.array(rows[rows > 1])], ["value", "rows"])

    found = (texts.select("text").mapInArrow(counts, "value long, rows long").groupBy("value")
             .agg(F.sum("rows").alias("rows")).where(F.col("rows") > least_rows)
             .orderBy(F.desc("rows"), "value").limit(most).select("value").toPandas()["value"])
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


def _signatures(docs: DataFrame, frequent: np.ndarray, percent: int, shingle_words: int) -> DataFrame:
    """Per document: set size, digest of the set, and its values for the index in their common order."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in row_slices(batch.column(1)):
                sizes, digests, index = [], [], []
                for s in shingle_sets(part, shingle_words):
                    n = len(s)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    hot = np.zeros(n, dtype=bool)
                    if n and len(frequent):
                        hot = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                    enough = n - -(-percent * n // 100) + 1
                    # Two bits of the hash make room for the order: frequent values last, and no sign.
                    kept = np.concatenate((s[~hot][:enough] >> _TWO, (s[hot] >> _TWO) | _LAST))
                    index.append(kept[:enough] if n else s)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, len(part)) for i in (0, 2)), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), _lists(index)],
                    ["id", "row", "n", "digest", "index"])
                row += len(part)

    return docs.select("id", "text", "row").mapInArrow(sign, "id long, row long, n long, digest binary, index array<long>")


def most_shared(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> int:
    """Upper bound of the values that two sets of ``n_a`` and ``n_b`` share, from the first of each in order.

    Up to the smaller of the two last values both sets are known, so what only
    one of them has there is missing from the other.
    """
    a, b = a[:np.searchsorted(a, b[-1], "right")], b[:np.searchsorted(b, a[-1], "right")]
    if not len(a) or not len(b):
        return min(n_a - len(a), n_b - len(b))
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return both + min(n_a - len(a), n_b - len(b))


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Of the pairs, those that their values in the index don't rule out; no similar pair is lost."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(name).to_numpy() for name in ("n_a", "n_b")]
            (ends_a, flat_a), (ends_b, flat_b) = (
                (np.asarray(c.offsets) - c.offsets[0].as_py(), np.asarray(c.flatten()))
                for c in (batch.column("index_a"), batch.column("index_b")))
            shared = np.array([
                most_shared(flat_a[ends_a[i]:ends_a[i + 1]], flat_b[ends_b[i]:ends_b[i + 1]], sizes[0][i], sizes[1][i])
                for i in range(len(batch))], dtype=np.int64)
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(
                pa.array(100 * shared >= percent * (sizes[0] + sizes[1] - shared)))

    return pairs.mapInArrow(possible, "a long, b long, n_a long, n_b long")


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets are similar enough."""
    near = pairs
    for side in ("a", "b"):
        near = near.join(nodes.select("node", "n", "index").toDF(side, f"n_{side}", f"index_{side}"), side)
    near = written(_possible(near, percent), "near-pairs")

    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = written(nodes.select("node", "row", "digest").join(wanted, "node"), "near-nodes")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in row_slices(batch.column(2)):
                sets = list(shingle_sets(part, shingle_words))
                # Another text whose row has the same hash is left out.
                same = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() == d for s, d in zip(
                    sets, batch.column(1).slice(row, len(part)).to_pylist(), strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), _lists(sets)], ["node", "values"]).filter(same)
                row += len(part)

    texts = docs.select("row", "text").join(hinted(wanted), "row")
    sets = texts.select("node", "digest", "text").mapInArrow(full_sets, "node long, values array<long>")
    sets = written(sets.dropDuplicates(["node"]), "near-sets")  # a repeated row is found once per copy
    for side in ("a", "b"):
        near = near.join(sets.toDF(side, f"values_{side}"), side)
    both = F.size(F.array_intersect("values_a", "values_b"))
    return near.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _similar_size(a: str, b: str, percent: int):
    return (100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a))


def _enough_left(a: str, b: str, percent: int):
    """Whether two sets can be similar if the value at their ``place`` is the first they share.

    A similar pair passes in the list of its first common value, so no link is lost.
    """
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return 100 * left >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - left)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of near-duplicate texts: one row (id, n_shingles, component_id, kept) per input row.

    Two texts are linked if their sets of ``shingle_words``-word shingles
    overlap by ``percent`` of their union or more; a group holds what links
    reach.  ``component_id`` is the smallest id of the group and ``kept`` marks
    its row.  Other columns of ``docs`` are not read.

    A text that is null or has no words has no shingles and is linked with
    nothing, other such texts included.  A shorter text than one shingle counts
    as one.  Repeated rows and equal texts are one group; rows that share an id
    but not a text are judged by their own text.  A row without an id keeps a
    null ``kept`` flag only if its whole group has none.  No rows: no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    frequent = frequent_shingles(docs, shingle_words)
    signed = written(_signatures(docs, frequent, percent, shingle_words), "signatures")

    nodes = (signed.where("n > 0").groupBy("digest")
             .agg(F.min_by(F.struct("n", "index", "row"), "id").alias("one"), F.min("id").alias("id"),
                  F.any_value(F.struct("n", "index", "row")).alias("any")))
    nodes = written(nodes.select(F.monotonically_increasing_id().alias("node"), "id", "digest",
                                 F.coalesce("one", "any").alias("one")).select("node", "id", "digest", "one.*"),
                    "distinct-sets")

    lists = nodes.select("node", "n", F.posexplode("index").alias("place", "value"))
    lengths = lists.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    lists = written(lists.join(lengths, "value"), "inverted-lists")

    central = lists.groupBy("node").agg(F.sum("members").alias("weight"))
    pivots = (lists.join(central, "node").groupBy("value")
              .agg(F.max(F.struct("weight", -F.col("node"), "n")).alias("p"))
              .select("value", (-F.col("p.col2")).alias("pivot"), F.col("p.n").alias("pivot_n")))
    stars = (lists.join(pivots, "value").where("node != pivot").where(_similar_size("n", "pivot_n", percent))
             .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
    links = written(_confirmed(stars, nodes, docs, percent, shingle_words), "links")
    groups = connected_components(links)

    lists = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (lists.groupBy("value", "component").agg(F.count("*").alias("rows")).groupBy("value")
               .agg(F.max(F.struct("rows", "component")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("value", F.col("top.component").alias("top")))
    apart = written(lists.join(largest, "value").select("value", "node", "n", "place", "component",
                                                        (F.col("component") == F.col("top")).alias("in_top")),
                    "lists-apart")
    one, other = apart.where("not in_top").alias("x"), apart.alias("y")
    rest = (one.join(other, F.expr("x.value = y.value and x.component != y.component "
                                   "and (y.in_top or x.node < y.node)") & _enough_left("x", "y", percent))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    links = links.union(_confirmed(rest, nodes, docs, percent, shingle_words))
    groups = connected_components(links)

    members = nodes.select("node", "id", "digest").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    first = members.groupBy("component").agg(F.min("id").alias("component_id"))
    members = members.join(first, "component").select("digest", "component_id")
    empty = signed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return (signed.where("n > 0").select("id", "n", "digest").join(members, "digest")
            .select("id", "n", "component_id").union(empty)
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))
