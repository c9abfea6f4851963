"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Vectors are projected on many random lines.  Two vectors collide on a line if
one lies in a window around the other; close vectors collide on nearly all
lines, others on few.  Pairs with enough collisions are verified by their exact
cosine.  The number that is enough follows from the wanted recall.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.storage import written

LINES = 48
RECALL = 0.99999
BLOCK_ROWS = 2048


def calibrated(cosine: float, lines: int = LINES, recall: float = RECALL) -> tuple[float, int]:
    """Half width of the windows, and the collisions that pairs at ``cosine`` reach with probability ``recall``."""
    half = 2 * math.sqrt(2 * (1 - cosine))
    hit = math.erf(2 / math.sqrt(2))
    missed, enough = 0.0, 0
    while True:
        missed += math.comb(lines, enough) * hit ** enough * (1 - hit) ** (lines - enough)
        if missed > 1 - recall:
            return half, enough
        enough += 1


def _links(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors in ``a`` and ``b`` whose cosine is at least ``cosine``."""
    half, enough = calibrated(cosine)
    lines = np.random.default_rng(12345).normal(size=(a.shape[1], LINES))
    left, right = a @ lines, b @ lines
    collisions = np.zeros((len(a), len(b)), dtype=np.uint8)
    for k in range(LINES):
        order = np.argsort(right[:, k], kind="stable")
        rank = np.empty(len(b), dtype=np.uint16)
        rank[order] = np.arange(len(b))
        line = right[order, k]
        first = np.searchsorted(line, left[:, k] - half)
        width = np.searchsorted(line, left[:, k] + half, side="right") - first
        # Below the window the difference wraps round to a large number.
        collisions += (rank[None, :] - first.astype(np.uint16)[:, None]) < width.astype(np.uint16)[:, None]
    i, j = np.nonzero(collisions >= enough)
    near = [np.einsum("ij,ij->i", a[i[s:s + 65536]], b[j[s:s + 65536]]) >= cosine for s in range(0, len(i), 65536)]
    near = np.concatenate([np.zeros(0, bool), *near])
    return i[near], j[near]


def _smallest_reachable(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(rows: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Groups of near-duplicate vectors of equal label: (id, n_links, component_id, kept) per row.

    ``n_links`` counts the other rows with a cosine of ``cosine`` or more,
    ``component_id`` is the smallest id that such links reach.  Vectors that
    are null, empty, zero, or hold a null or non-finite component, and rows
    without a label, are linked with nothing.  Equal vectors are compared once
    and count as often as they occur.  Vectors of other lengths don't match.

    Each label's distinct vectors are dealt into blocks and every two blocks
    of a label meet in one task, so memory is bounded and a hot label is
    spread over many tasks.  Within a label the work is quadratic.
    """
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                       F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("usable", F.coalesce(F.expr(
        "label is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < "
        "double('infinity')) and exists(v, x -> x != 0)"), F.lit(False)))
    nodes = written(rows.where("usable").groupBy("label", "v").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
                    .select(F.monotonically_increasing_id().alias("node"), "*"), "distinct-vectors")

    sizes = nodes.groupBy("label", F.size("v").alias("dims")).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = (nodes.withColumn("dims", F.size("v")).join(sizes, ["label", "dims"])
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("label", "dims", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "node", "copies", "v"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, node, copies = (np.asarray(table[c]) for c in ("block", "node", "copies"))
        v = np.asarray(table["v"].combine_chunks().flatten(), dtype=np.float64).reshape(len(node), -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
        left = np.flatnonzero(block == table["low"][0].as_py())
        right = np.flatnonzero(block == table["high"][0].as_py())
        found_i, found_j = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for s in range(0, len(left), BLOCK_ROWS):
            for t in range(0, len(right), BLOCK_ROWS):
                i, j = _links(v[left[s:s + BLOCK_ROWS]], v[right[t:t + BLOCK_ROWS]], cosine)
                found_i.append(left[s + i])
                found_j.append(right[t + j])
        i, j = np.concatenate(found_i), np.concatenate(found_j)
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, copies[j], minlength=len(node))
        if table["low"][0] != table["high"][0]:
            links += np.bincount(j, copies[i], minlength=len(node))
        linked = np.flatnonzero(links)
        reached = _smallest_reachable(len(node), i, j)
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "to": node[reached[linked]]})

    found = written(blocks.groupBy("label", "dims", "low", "high").applyInArrow(
        compare, "node long, links long, to long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    members = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = members.groupBy("component").agg(F.min("id").alias("component_id"))
    members = members.join(first, "component").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("usable").join(members, ["label", "v"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      (F.col("id") == F.col("component_id")).alias("kept"))
