"""Running totals over a whole ordered table, with no order kept in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.storage import written


def with_running_totals(rows: DataFrame, order: list[Column | str], amounts: dict[str, Column]) -> DataFrame:
    """Add a long column per entry of ``amounts``: the sum of that amount over all rows before, in ``order``.

    Each task sums one range of the order, and the totals of earlier ranges (a
    row per partition) are added back.  The summed ranges are written once, so
    equal rows and repeated reads can't change a row's place.  Amounts must not
    be null; an empty table stays empty.
    """
    sized = rows.select("*", *[amount.cast("long").alias(f"_{name}") for name, amount in amounts.items()])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in sized.schema),
                        *(f"`{name}` long" for name in amounts), "_range int"])

    names = list(amounts)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, totals = TaskContext.get().partitionId(), dict.fromkeys(names, 0)
        for batch in batches:
            columns = batch.columns
            for name in names:
                amount = batch.column(f"_{name}").to_numpy(zero_copy_only=False)
                sums = totals[name] + np.cumsum(amount)
                columns.append(pa.array(sums - amount, pa.int64()))
                totals[name] = int(sums[-1]) if len(sums) else totals[name]
            columns.append(pa.array(np.full(batch.num_rows, part), pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *names, "_range"])

    ranged = written(sized.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(summed, schema), "ranges")
    ends = ranged.groupBy("_range").agg(*[F.max(F.col(n) + F.col(f"_{n}")).alias(n) for n in amounts])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("_range", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}")
                                      for n in amounts])
    # One row per shuffle partition, however large the table is.
    return ranged.join(F.broadcast(offsets), "_range").select(
        *rows.columns, *[(F.col(n) + F.col(f"_before_{n}")).alias(n) for n in amounts])
