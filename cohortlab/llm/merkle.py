"""A Merkle manifest of a table, and the versions that changed rows would make of it.

Rows are leaves of one tree per group, and the groups' roots are leaves of an
upper tree.  The tree is persistent: a changed leaf makes a version that copies
only the leaf's ancestors and shares every other node with the original.  Trees
are built and copied in aligned blocks of ``2 ** BLOCK_LEVELS`` neighbours, one
task per block; the blocks' tops are the leaves of the next layer, where each
version goes on from the top that it has reached.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.running import with_running_totals
from cohortlab.llm.storage import written

BLOCK_LEVELS = 8
_PROOF = "array<struct<left: string, right: string>>"
_ARROW_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of a row's values: each as its length in UTF-8 bytes, a colon and the value; a null is a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _digest(nodes: str) -> str:
    return hashlib.sha256(nodes.encode()).hexdigest()


def _block(table: pa.Table) -> pa.Table:
    """Build one aligned block; add each node's siblings on the way up, the nodes that its change copies, and the top."""
    table = table.sort_by("position")
    levels = [table["digest"].to_pylist()]
    for _ in range(min(BLOCK_LEVELS, (table["size"][0].as_py() - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    proofs, copies = [], []
    for place, changed in enumerate(table["changed"].to_pylist()):
        proof, copied = [], None if changed is None else [changed]
        for level in levels[:-1]:
            left, right = (level[place - 1], "") if place % 2 else ("", "".join(level[place + 1:place + 2]))
            proof.append({"left": left, "right": right})
            if copied:
                copied.append(_digest(left + copied[-1] + right))
            place //= 2
        proofs.append(proof)
        copies.append(copied)
    return (table.append_column("proof", pa.array(proofs, _ARROW_PROOF))
            .append_column("copied", pa.array(copies, pa.list_(pa.string())))
            .append_column("top", pa.array(levels[-1] * len(table), pa.string())))


def _continued(copied: Column, proof: Column) -> Column:
    """A version's copied nodes, carried on past the siblings of an upper layer."""
    return F.aggregate(proof, copied, lambda path, step: F.concat(path, F.array(F.sha2(F.concat(
        step["left"], F.element_at(path, -1), step["right"]), 256))))


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add proof, copied and top to the nodes (tree, position, size, digest, changed, ...) of trees of any size."""
    blocks = nodes.withColumn("block", F.shiftright("position", BLOCK_LEVELS))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema),
                        f"proof {_PROOF}", "copied array<string>", "top string"])
    built = written(blocks.groupBy("tree", "block").applyInArrow(_block, schema), "tree-blocks")
    if built.where(F.col("size") > 1 << BLOCK_LEVELS).isEmpty():
        return built.drop("block")
    tops = built.where(F.col("position") % (1 << BLOCK_LEVELS) == 0).select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"),
        F.col("top").alias("digest"), F.lit(None).cast("string").alias("changed"))
    return _above(built, _climbed(tops), ["tree", "block"]).drop("block")


def _above(nodes: DataFrame, upper: DataFrame, keys: list[str]) -> DataFrame:
    """Join each node's path with that of the upper node it leads to, found by (tree, position)."""
    up = upper.select(F.col("tree").alias(keys[0]), F.col("position").alias(keys[1]), F.col("proof").alias("more"),
                      F.col("top").alias("upper_top"))
    return (nodes.join(up, keys).withColumn("copied", _continued(F.col("copied"), F.col("more")))
            .withColumn("proof", F.concat("proof", "more")).withColumn("top", F.col("upper_top"))
            .drop("more", "upper_top"))


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, changed: Column | None = None) -> DataFrame:
    """The place of every row in the table's Merkle tree, and the version that its change would make.

    ``leaf`` is a row's digest (see ``row_digest``).  Each group's leaves are
    ordered by ``key``, the groups by their names; two neighbours, or a last one
    alone, become the SHA-256 of their hex digests until one is left.

    Returns one row per row: key, group, leaf, ``subroot`` (of its group), ``root``,
    ``proof`` (its siblings level by level, left or right of its path; both empty
    where it has none) and ``copied``: for a row with a ``changed`` digest, the
    nodes of its version from the new leaf to the new root; all others are shared.
    Null keys and the null group come first, and rows with equal keys are ordered
    by their digests.  An empty table has an empty manifest.
    """
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("digest"),
                         (F.lit(None) if changed is None else changed).cast("string").alias("changed"))
    placed = with_running_totals(leaves, ["group", "key", "digest"], {"place": F.lit(1)})
    trees = with_running_totals(placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")),
                                ["group"], {"tree": F.lit(1)}).alias("t")
    inner = _climbed(placed.join(trees, placed["group"].eqNullSafe(F.col("t.group"))).select(
        "key", placed["group"], "digest", "changed", "tree", "size", (F.col("place") - F.col("first")).alias("position")))
    subroots = inner.where("position = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(trees.count()).alias("size"),
        F.col("top").alias("digest"), F.lit(None).cast("string").alias("changed"))
    whole = _above(inner.withColumn("subroot", F.col("top")).withColumn("upper", F.lit(0).cast("long")),
                   _climbed(subroots), ["upper", "tree"])
    return whole.select(F.col("key").alias(key), F.col("group").alias(group), F.col("digest").alias("leaf"), "subroot",
                        F.col("top").alias("root"), "proof", "copied")
