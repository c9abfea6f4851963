"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight, so the
ascending order of the keys is a weighted sample of any length (Efraimidis and
Spirakis).  A source whose budget exceeds its size gives all its documents in
complete epochs first; the rest of the budget goes to the documents with the
smallest keys, found from running totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.running import with_running_totals
from cohortlab.llm.words import row_slices, text_bytes, word_spans

#: Weights of the sources in the order of their names, repeated.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input, and the most that one source may be repeated.
SHARE, MOST_EPOCHS = 1.5, 2


def word_count(text: Column | str) -> Column:
    """Number of words between spaces and \\t \\n \\v \\f \\r; null and empty texts have none."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        sizes = [np.diff(word_spans(*text_bytes(part))[2]) for part in row_slices(texts)]
        return pa.array(np.concatenate(sizes) if sizes else [], pa.int64())

    return counted(text)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, share: float = SHARE,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size): ``share`` of all sizes dealt by weight, ``most_epochs`` sizes at most.

    What a full source can't take is dealt to the others by weight.  So every
    target is the smaller of its cap and its weight times one common level, and
    that level is the largest that the sources, taken in the order in which they
    fill up, leave to the rest.
    """
    ranked = with_running_totals(sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most_epochs)
    filling = with_running_totals(capped, [F.col("cap") / F.col("weight"), "place"],
                                  {"full": F.col("cap"), "full_weight": F.col("weight")})
    total = filling.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    left = F.lit(share * (total["size"] or 0)) - F.col("full")
    level = filling.agg(F.max(left / (F.lit(total["weight"]) - F.col("full_weight")))).first()[0] or 0.0
    return filling.select("source", "source_size", "first", F.least(
        F.col("cap").cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: DataFrame | None = None, seed: int = 7, **targets) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns the id, source, ``size`` in words, the source's ``source_size`` and
    ``target`` (see ``source_targets``, which ``targets`` is passed to), the
    complete ``epochs`` that the source is repeated, and ``taken``: the
    document's words in the mix, repeats counted.  The document on which a
    budget runs out gives only its first words, so each source meets its target
    to the word.

    ``weights`` (id, ``weight``) gives documents their chance against others of their
    source: a positive number, the largest if an id has several, 1 if it has none.  The draw depends on seed, id and text alone: reruns agree, and
    repeated rows are interchangeable.  The null source comes last; null texts have
    no words and are not taken; an empty table gives no rows.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                       drawn.alias("drawn"), F.lit(1.0).alias("weight"))
    if weights is not None:  # joined to sizes, so that no text is shuffled
        found = weights.groupBy(F.col(id_col).alias("id")).agg(F.max("weight").cast("double").alias("weight"))
        rows = rows.drop("weight").join(found, "id", "left").fillna(1.0, ["weight"])
    rows = rows.select("id", "source", "size", (-F.log((F.col("drawn") + 1) / F.lit(2.0 ** 53)) / F.col("weight")).alias("key"))
    ordered = with_running_totals(rows, ["source", "key", "id", "size"], {"before": F.col("size")})
    sources = source_targets(ordered.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                           F.min("before").alias("first")), **targets).alias("s")
    size, whole = F.col("size"), F.col("s.source_size")
    epochs = F.when(whole > 0, F.floor(F.col("target") / whole)).otherwise(0)
    rest = F.round(F.col("target") - F.col("epochs") * whole).cast("long") - (F.col("before") - F.col("first"))
    return (ordered.join(sources, ordered["source"].eqNullSafe(F.col("s.source"))).withColumn("epochs", epochs)
            .select(F.col("id").alias(id_col), ordered["source"].alias(source_col), "size", "source_size", "target",
                    "epochs", (F.col("epochs") * size + F.greatest(F.lit(0), F.least(size, rest))).alias("taken")))
