"""Merkle manifest, source mix and source divergence against plain versions, on made-up documents."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm.divergence import source_divergence
from cohortlab.llm.merkle import manifest, row_digest
from cohortlab.llm.mixing import mixed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position int, place string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with nulls, empty and long texts, long terms, a hot source and a repeated row."""
    rng = random.Random(3)
    words = ["Apple", "apple", "pear", "Straße", "ÉTÉ", "a", "of", "x1y", "don't", "internationalisation",
             "Donaudampfschifffahrt", "字" * 30, "exactly8", "sixteenletters16", "sixteenlettersab", "eightchr"]
    out = []
    for i in range(700):
        lang = rng.choice(["en"] * 6 + ["de", None, ""])
        text = " ".join(rng.choices(words, [rng.random() + 0.1 for _ in words], k=rng.choice([0, 1, 5, 40])))
        out.append((i, text, lang, rng.choice(["web"] * 4 + ["news", "book", None]), rng.choice([len(text), None]), 1, "?"))
    out += [(700, None, "en", "web", None, 1, None), (701, "long " * 60_000, "en", "book", 3, 1, ""),
            (702, "alone", "fr", "web", 5, 1, ""), (703, "字" * 90_000, "en", "news", 1, 1, "")]
    return [*out, out[5]]


def _root(nodes: list[str]) -> tuple[str, list[str]]:
    """Root, and each leaf's siblings level by level, joined."""
    paths, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(members):
            for leaf in own:
                paths[leaf] += nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
        nodes = [_h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


def _leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def test_manifest_matches_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("changed"), 256))
    found = manifest(docs, "doc_id", "lang", row_digest(*columns), changed).collect()
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    subroots = [_root([_leaf(r) for r in trees[lang]]) for lang in order]
    root, upper = _root([s[0] for s in subroots])
    want = Counter((row[0], _leaf(row), subroot, root, path + upper[i]) for i, (lang, (subroot, paths)) in
                   enumerate(zip(order, subroots, strict=True)) for row, path in zip(trees[lang], paths, strict=True))
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.proof)) for r in found) == want
    for r in found:
        assert (r.copied is None) == (r.doc_id % 5 > 0)
        node = _h("changed")
        for copy, step in zip(r.copied[1:] if r.copied else [], r.proof, strict=r.copied is not None):
            node = _h(step.left + node + step.right)
            assert copy == node
    copied = next(r.copied for r in found if r.doc_id == 15)
    rebuilt = [[_h("changed") if r[0] == 15 else _leaf(r) for r in trees[lang]] for lang in order]
    assert copied[-1] == _root([_root(leaves)[0] for leaves in rebuilt])[0] != root
    assert manifest(docs.limit(0), "doc_id", "lang", row_digest(*columns)).count() == 0
    alone = manifest(docs.where("doc_id = 702"), "doc_id", "lang", row_digest(*columns)).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == [] and alone.copied is None


def _targets(sizes: dict, share: float, most: int) -> dict:
    """Deal the budget by weight again and again until no source is above its cap."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, budget = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in full]
        level = (budget - sum(full.values())) / max(1, sum(weight[s] for s in open_))
        above = {s: most * sizes[s] for s in open_ if weight[s] * level > most * sizes[s]}
        if not above:
            return full | {s: weight[s] * level for s in open_}
        full |= above


def test_mix_meets_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixed(docs).toPandas()
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(WORD.findall(row[1] or ""))
    targets = _targets(sizes, 1.5, 2)
    assert len(found) == len(rows)
    assert found["size"].sum() == sum(sizes.values())
    for source, group in found.groupby(found.source.fillna("none")):
        name = None if source == "none" else source
        assert (group.source_size == sizes[name]).all()
        assert np.allclose(group.target, targets[name])
        assert abs(group.taken.sum() - targets[name]) <= 1
        assert ((group.taken >= group.epochs * group["size"]) & (group.taken <= 2 * group["size"])).all()
        assert ((group.taken - group.epochs * group["size"]).between(1, group["size"] - 1)).sum() <= 1
    again = mixed(docs.repartition(5)).toPandas()
    assert Counter(map(tuple, again[["doc_id", "taken"]].to_numpy())) == Counter(map(tuple, found[["doc_id", "taken"]].to_numpy()))
    assert mixed(docs.limit(0)).count() == 0
    assert {r.taken for r in mixed(docs.where("text is null")).collect()} == {0}


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                    F.lit("a").alias("source"), (F.col("id") % 2 * 3 + 1).alias("weight"))
    found = mixed(docs, weights=docs.select("doc_id", "weight"), share=0.25).withColumn("good", F.col("doc_id") % 2 == 1)
    taken = {r.good: r.taken / 3 for r in found.groupBy("good").agg(F.sum("taken").alias("taken")).collect()}
    assert taken[True] + taken[False] == 1000
    # Chances 1 and 4: the sampled share solves (1 - s)**4 among the good where it is 1 - s among the others.
    assert 2.7 < taken[True] / taken[False] < 4


def _divergence(rows: list[tuple], least: int, top: int) -> set:
    groups, lang_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        lang_docs[lang or ""].update(set(terms))
    out = set()
    for lang in lang_docs.keys() | {g[0] for g in groups}:
        kept = [t for t, n in lang_docs[lang].items() if n >= least]
        own = {source: c for (other, source), c in groups.items() if other == lang}

        def shares(count: Counter, kept: list = kept) -> dict:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for source in own:
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // (p[source][t] + p[o][t]) for t in kept), o.encode())
                     for o in own if o != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // (p[source][t] + q[t])), t.encode()) for t in kept
                     if own[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize(("least", "top"), [(10, 10), (60, 3), (10_000, 10)])
def test_divergence_matches_plain_counts(spark, rows, least, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in source_divergence(docs, least_documents=least, top_terms=top).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _divergence(rows, least, top)


def test_divergence_of_an_empty_table(spark, rows):
    assert source_divergence(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0
