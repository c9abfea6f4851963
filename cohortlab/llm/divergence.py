"""How far the sources of each language differ in the terms that they use.

Terms are counted by length: up to eight bytes fit one 64-bit word and up to
sixteen fit two, which are put in order by radix passes and counted as runs;
longer terms are ordered as bytes, in buckets of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.storage import written
from cohortlab.llm.words import LOWER, row_slices, text_bytes, word_spans

#: Documents of a language that must hold a term for it to be compared, and the terms reported per group.
LEAST_DOCUMENTS, TOP_TERMS = 10, 10
SCALE = 1_000_000_000

_BLOCK_BYTES = 8 << 20
#: Terms are runs of ASCII letters and of all characters beyond ASCII.
_BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def radix_order(order: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Reorder ``order`` by ascending values of a 64-bit column, keeping the order of equal values."""
    for shift in range(0, 64, 16):
        digit = (column >> np.uint64(shift)).astype(np.uint16)
        if len(digit) and digit.min() != digit.max():
            order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16-bit values
    return order


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Eight bytes from each start as one number, first byte highest, zeros from its length on."""
    word = np.zeros(len(starts), np.uint64)
    for i in range(8):
        inside = i < lengths
        word = (word << np.uint64(8)) | np.where(inside, data[np.where(inside, starts + i, 0)], 0).astype(np.uint64)
    return word


def _padded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each term as a fixed-width byte string."""
    width = int(lengths.max())
    out = np.zeros((len(starts), width), np.uint8)
    row = np.repeat(np.arange(len(starts)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = data[starts[row] + column]
    return out.view(f"S{width}").ravel()


def _runs(order: np.ndarray, keys: list[np.ndarray], row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First member, length and number of different rows of each run of equal keys."""
    changed = np.zeros(len(order), bool)
    changed[0] = True
    for key in keys:
        changed[1:] |= key[order[1:]] != key[order[:-1]]
    new_row = changed.copy()
    new_row[1:] |= row[order[1:]] != row[order[:-1]]
    at = np.flatnonzero(changed)
    return order[at], np.diff(at, append=len(order)), np.add.reduceat(new_row.astype(np.int64), at)


def counted_terms(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(group, term, occurrences, texts that hold it) of the terms in each group of texts, one bucket at a time."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets, _BETWEEN)
    data, lengths = LOWER[data], ends - starts
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    bucket = np.where(lengths <= 16, (lengths > 8).astype(np.int64), np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    for kind in np.unique(bucket):
        chosen = np.flatnonzero(bucket == kind)
        at, size, rows_of = starts[chosen], lengths[chosen], row[chosen]
        groups, order = group[rows_of].astype(np.uint64), np.arange(len(chosen))
        if kind < 2:
            keys = [_packed(data, at + 8 * i, size - 8 * i) for i in range(kind + 1)]
            for key in reversed(keys):
                order = radix_order(order, key)
        else:
            keys = [_padded(data, at, size)]
            order = np.argsort(keys[0], kind="stable")
        order = radix_order(order, groups)
        first, count, texts_with = _runs(order, [*keys, groups], rows_of)
        terms = [data[a:a + n].tobytes() for a, n in zip(at[first].tolist(), size[first].tolist(), strict=True)]
        yield groups[first].astype(np.int64), pa.array(terms, pa.binary()).cast(pa.string()), count, texts_with


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of a table (lang, source, text) without nulls.

    Each group also has a row with an empty term and no counts, so groups
    without terms are known too.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in row_slices(batch.column("text"), _BLOCK_BYTES):
                part = batch.slice(at, len(texts))
                at += len(texts)
                names = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
                seen = {}
                group = np.array([seen.setdefault((n["lang"], n["source"]), len(seen)) for n in names.to_pylist()])
                langs, sources = (pa.array(c, pa.string()) for c in zip(*seen, strict=True))
                none = np.zeros(len(seen), np.int64)
                for of, terms, count, documents in [(np.arange(len(seen)), pa.array([""] * len(seen)), none, none),
                                                    *counted_terms(texts, group)]:
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(of)), sources.take(pa.array(of)), terms, pa.array(count, pa.int64()),
                         pa.array(documents, pa.int64())], names=["lang", "source", "term", "count", "documents"])

    found = docs.select("lang", "source", "text").mapInArrow(
        counted, "lang string, source string, term string, count long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"),
                                                       F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 plus the smoothed share of a term in billionths, rounded down, without rounding errors."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of every two sources of a language, summed over this task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        shares = batch.column("shares")
        for lang in batch.column("lang").unique():
            own = shares.filter(pa.compute.equal(batch.column("lang"), lang))
            p = own.flatten().to_numpy().reshape(len(own), -1)
            total = sums.setdefault(lang.as_py(), np.zeros((p.shape[1], p.shape[1]), np.int64))
            for i in range(p.shape[1] - 1):
                a, b = p[:, i:i + 1], p[:, i + 1:]
                total[i, i + 1:] += ((a - b) ** 2 // (a + b)).sum(axis=0)
    for lang, total in sums.items():
        for i in range(len(total) - 1):
            others = np.arange(i + 1, len(total))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(others), pa.string()), "a": pa.array(np.full(len(others), i), pa.int32()),
                "b": pa.array(others, pa.int32()), "value": pa.array(total[i, i + 1:], pa.int64())})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language differ most, and by which terms each stands out.

    A language keeps the terms found in ``least_documents`` of its documents or
    more.  In each source a kept term has the share ``p = (count + 2) / (total +
    2 * terms)``, in billionths, and two shares lie ``(p - q)**2 / (p + q)`` apart.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` has each other
    source of the language with the distance summed over all kept terms.  Part
    ``term`` has the ``top_terms`` terms more frequent in the source than in its
    language that lie farthest from it.  Ranks go by falling value, then by item.

    Null languages, sources and texts count as empty strings.  A source alone in
    its language has no pairs; without kept terms all distances are 0.  The pairs
    of one language's sources are held by each task, so sources should number
    thousands at most.  An empty table gives no rows.
    """
    clean = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = written(term_counts(clean), "term-counts")
    frequent = (counts.where("term != ''").groupBy("lang", "term")
                .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
                .where(F.col("documents") >= least_documents))
    kept = written(counts.join(frequent.drop("documents"), ["lang", "term"]).groupBy("lang", "term", "lang_count")
                   .agg(F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts")), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    in_source = kept.select("lang", "term", "lang_count", F.explode("counts").alias("source", "count"))
    totals = in_source.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = written(counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
                     .join(languages, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "term-groups")

    p, q = _share(F.col("count"), F.col("total"), F.col("terms")), _share(F.col("lang_count"), F.col("lang_total"),
                                                                         F.col("terms"))
    terms = (in_source.join(groups, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _distance(F.col("p"), F.col("q")).alias("value")))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top_terms)

    sources = groups.groupBy("lang", "terms").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)),
                                                     s["total"], F.col("terms")))
    sums = (kept.join(sources, "lang").select("lang", shares.alias("shares"))
            .mapInArrow(_pair_sums, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    each = sources.select("lang", "sources", F.posexplode("sources").alias("i", "own"))
    pairs = (each.select("lang", "i", "own", F.posexplode("sources").alias("j", "other")).where("i != j")
             .withColumn("a", F.least("i", "j")).withColumn("b", F.greatest("i", "j"))
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", F.col("own.source").alias("source"), F.lit("pair").alias("part"),
                     F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(first)))
    return pairs.union(terms)
