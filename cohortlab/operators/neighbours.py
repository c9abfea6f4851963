"""Exact nearest rows by the measures that two rows share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a task compares at once, from either side.
BLOCK_ROWS = 1 << 16
#: Pairs that are looked at together are at most the product of these.
ASKED_ROWS, DEALT_ROWS = 256, 4096
DECIMALS = 9


def _matrix(table: pa.Table, measures: list[str]) -> np.ndarray:
    return np.column_stack([np.asarray(table[m].cast(pa.float64()).to_numpy()) for m in measures])


def nearest_rows(asked: np.ndarray, dealt: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(asked row, dealt row, distance) of the ``k`` nearest dealt rows of each asked one; ties go to the earlier row.

    NaN marks a missing measure.  The sum of squared differences less what the
    worst of the ``k`` so far would have is one matrix product, so only pairs
    below 0 are worked out one by one.
    """
    known_a, known_b = ~np.isnan(asked), ~np.isnan(dealt)
    a, b = np.where(known_a, asked, 0.0), np.where(known_b, dealt, 0.0)
    right = np.hstack([known_b, b * b, b]).T
    longest = (b * b).sum(axis=1).max(initial=0.0)
    empty = np.zeros(0, np.int64)
    found = [(empty, empty, np.zeros(0))]
    for start in range(0, len(a), ASKED_ROWS):
        x, known = a[start:start + ASKED_ROWS], known_a[start:start + ASKED_ROWS]
        squares = x * x
        worst = np.full(len(x), np.inf)
        row, column, distance = empty, empty, np.zeros(0)
        first = 0
        while first < len(b):
            last = first + (DEALT_ROWS if first else DEALT_ROWS // 8)
            # A later row only wins if its rounded distance is smaller; nothing is nearer than 0.
            limit = np.where(worst > 0, np.maximum(worst - 0.4 * 10.0 ** -DECIMALS, 0.0) ** 2, -1.0)
            open_ended = np.isinf(limit)
            limit[open_ended] = 0.0
            left = np.hstack([squares - limit[:, None] * known, known, -2 * x])
            slack = 1e-13 * (squares.sum(axis=1) + longest + x.shape[1] * limit)
            i, j = np.nonzero((left @ right[:, first:last] <= slack[:, None]) | open_ended[:, None])
            j += first
            first = last
            shared, total = np.zeros(len(i)), np.zeros(len(i))
            for m in range(x.shape[1]):
                both = known[i, m] & known_b[j, m]
                shared += both
                total += np.where(both, (x[i, m] - b[j, m]) ** 2, 0.0)
            enough = shared >= max(least, 1)
            i, j = i[enough], j[enough]
            if not len(i):
                continue
            gap = np.round(np.sqrt(total[enough] / shared[enough]), DECIMALS)
            row, column, distance = np.append(row, i), np.append(column, j), np.append(distance, gap)
            order = np.lexsort((column, distance, row))
            row, column, distance = row[order], column[order], distance[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            worst[row[place == k - 1]] = distance[place == k - 1]
            row, column, distance = row[place < k], column[place < k], distance[place < k]
        found.append((row + start, column, distance))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest(prospects: DataFrame, candidates: DataFrame, measures: list[str], k: int = 10, least: int = 4,
            blocks: int | None = None) -> DataFrame:
    """The ``k`` most similar candidates of each prospect's own position group.

    Both sides have player_id, year, position_group and the measures.  The
    distance is the root mean squared difference over the measures that both
    have; pairs with fewer than ``least`` are left out.  Ties go to the smaller
    match_id, then match_year.  Rows without a position group match nothing.

    Both sides are dealt into blocks (the candidates into ``blocks`` if given),
    and every two blocks of a group meet in one task, which passes on only the
    best ``k`` of each prospect.  So memory is bounded and no pair is ever
    stored, though the number of comparisons is quadratic within a group.
    """
    keys = ["player_id", "year"]
    most = [df.where("position_group is not null").groupBy("position_group").count().agg(F.max("count")).first()[0] or 0
            for df in (prospects, candidates)]
    slices, blocks = -(-most[0] // BLOCK_ROWS) or 1, blocks or -(-most[1] // BLOCK_ROWS) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # New names tell the sides apart when both come from one table.
        return df.where("position_group is not null").select(
            *[F.col(c).alias(c) for c in ("position_group", *keys)], F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
            *[F.col(m).cast("double").alias(m) for m in measures]).groupBy("position_group", "slice", "block")

    def compare(asked: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by([(key, "ascending") for key in keys])
        i, j, distance = nearest_rows(_matrix(asked, measures), _matrix(known, measures), k, least)
        columns = [*(asked[key].take(pa.array(i)) for key in keys), *(known[key].take(pa.array(j)) for key in keys)]
        return pa.table([*columns, pa.array(distance)], names=[*keys, "match_id", "match_year", "distance"])

    types = [f"{name} {df.schema[key].dataType.simpleString()}" for df, names in (
        (prospects, keys), (candidates, ["match_id", "match_year"])) for name, key in zip(names, keys)]
    pairs = dealt(prospects, "slice", slices, "block", blocks).cogroup(dealt(candidates, "block", blocks, "slice", slices)) \
        .applyInArrow(compare, ", ".join([*types, "distance double"]))
    order = Window.partitionBy(*keys).orderBy("distance", "match_id", "match_year")
    return pairs.withColumn("match_rank", F.row_number().over(order)).where(F.col("match_rank") <= k)
