"""Near-duplicates, fingerprints, vectors, chats and text scores against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import fingerprints
from cohortlab.llm.chat import FOLLOWS, INSERT_COST, LAST, MERGE_COST, RELABEL_COST, ROLES, formatted_chats, repair
from cohortlab.llm.context_trees import text_scores
from cohortlab.llm.embeddings import near_vectors
from cohortlab.llm.near_duplicates import most_shared, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(count: int, linked) -> list[int]:
    group = list(range(count))
    for i in range(count):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def _edited_copies(rng: random.Random, count: int) -> list[str]:
    """Made-up texts: some share a header, many are copies of others with a few words changed."""
    words = [f"w{i}" for i in range(400)]
    texts: list[str] = []
    for _ in range(count):
        if texts and rng.random() < 0.6:
            own = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
        else:
            own = ["all", "rights", "reserved", "by", "the", "author", "of", "this"] * (rng.random() < 0.5)
            own = own + rng.choices(words, k=rng.choice([1, 3, 6, 30, 120]))
        texts.append(" ".join(own))
    return texts


def test_near_duplicates_match_all_pairs(spark):
    texts = _edited_copies(random.Random(4), 260) + [None, "", " \n ", "Short text", "short  TEXT"]
    sets = [_shingles(t) for t in texts]
    want = _groups(len(texts), lambda i, j: len(sets[i] & sets[j]) > 0
                   and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    found = near_duplicates(docs, percent=85).toPandas().sort_values("doc_id")
    assert found.component_id.tolist() == want
    assert found.n_shingles.tolist() == [len(s) for s in sets]
    assert found.kept.tolist() == [i == g for i, g in enumerate(want)]


def test_near_duplicates_with_added_text(spark):
    """Copies of a very common text that go on with words of their own (made up) still join its group."""
    common = " ".join(f"c{i}" for i in range(200))
    texts = [f"{common} {k}" for k in range(60)]
    texts += [" ".join([common, *(f"{k}x{i}" for i in range(40 + k % 12))]) for k in range(240)]
    sets = [_shingles(t) for t in texts]
    want = _groups(len(texts), lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates(docs, percent=80).toPandas().sort_values("doc_id").component_id.tolist() == want


def test_near_duplicates_that_look_apart_in_a_sample(spark):
    """Made-up texts that share 86 % of their shingles, but only 42 of the 64 with the smallest hashes."""
    words = [f"31241.{i}" for i in range(476)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:408]))], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs, percent=85).collect()] == [1, 1]


def test_most_shared_is_never_too_low():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(1, 60))) for _ in range(2))
        known = [s[:rng.integers(1, len(s) + 1)] for s in (a, b)]
        both = len(np.intersect1d(a, b))
        assert both <= most_shared(*known, len(a), len(b))
        assert both == most_shared(a, b, len(a), len(b)) or a[-1] != b[-1]


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(map(str, range(60_000)))
    docs = spark.createDataFrame([(2, long), (1, long + " end"), (1, long + " end"), (None, long), (3, None)],
                                 "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(
        [(2, 1, False), (1, 1, True), (1, 1, True), (None, 1, None), (3, 3, True)])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_of_an_edit(spark):
    texts = _edited_copies(random.Random(8), 120) + ["", "é" * 9, "x y"]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = fingerprints.edited_likeness(docs, ranges=5).toPandas().sort_values("doc_id")
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert found.n_chars.tolist() == list(map(len, texts))
    assert found.edited_sha256.tolist() == [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    for a, e, near in zip(texts, edited, found.near_edited, strict=True):
        a, e = _shingles(a), _shingles(e)
        assert near == pytest.approx(len(a & e) / len(a | e) if a | e else 1.0)
    one = fingerprints.edited_likeness(docs.limit(1))
    assert one.count() == 1 and fingerprints.edited_likeness(docs.limit(0)).count() == 0


def test_parts_of_the_ordered_texts_have_like_sizes(spark):
    # Texts of later ids are fifty times as long, and a third of the rows has no id.
    docs = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"),
                                    F.repeat(F.concat(F.col("id").cast("string"), F.lit(" ")),
                                             F.when(F.col("id") > 2000, 100).otherwise(2)).alias("text"))
    rows = fingerprints._with_next_rows(docs, 6)
    sizes = rows.where("not extra").groupBy(F.spark_partition_id()).agg(F.sum(F.length("text")), F.count("*")).collect()
    assert len(sizes) >= 5 and sum(r[2] for r in sizes) == 3000
    assert max(r[1] for r in sizes) < 2 * sum(r[1] for r in sizes) / len(sizes)
    assert fingerprints.edited_likeness(docs, "id", ranges=6).count() == 3000


def test_fingerprints_merge_and_estimate(spark):
    parts = [" ".join(f"t{i}" for i in range(a, b)) for a, b in ((0, 3000), (1000, 4000))]
    docs = spark.createDataFrame([("a", parts[0]), ("a", parts[1]), ("b", None)], "name string, text string")
    merged = dict(fingerprints.merged_fingerprints(
        docs.select("name", fingerprints.fingerprint("text").alias("fingerprint")), "name").collect())
    a, b = fingerprints.sketches(pa.array(parts))
    assert merged["a"] == fingerprints.to_text(fingerprints.merge(a, b)) and merged["b"] == ""
    assert fingerprints.from_text(merged["a"]).tolist() == fingerprints.merge(a, b).tolist()
    assert fingerprints.distinct_count(a) == pytest.approx(2996, rel=0.2)
    assert fingerprints.resemblance(a, b) == pytest.approx(0.5, abs=0.12)
    assert fingerprints.containment(a, b) == pytest.approx(0.667, abs=0.17)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = [base[i % 40] + rng.normal(size=16) * rng.choice([0, 0.1, 0.25]) for i in range(300)]
    labels = [int(i % 40 % 3) for i in range(300)]
    rows = [(i, [float(x) for x in v], k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, 1.0], 1), (904, [], 1),
           (905, rows[0][1], None)]
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    found = found.toPandas().sort_values("vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    assert found.n_links.tolist() == [*(near.sum(axis=1) - 1), *[0] * 6]
    assert found.component_id.tolist() == [*_groups(300, lambda i, j: near[i, j]), *range(900, 906)]


def _cheapest(roles: tuple) -> float:
    """Cost of the best legal chat, found by shortest path over (turns used, last role)."""
    cost = {(0, None): 0.0}
    for _ in range(3 * len(roles) + 4):
        for (used, last), c in list(cost.items()):
            steps = [((used, new), INSERT_COST) for new in FOLLOWS[last] if new != "system"]
            if used < len(roles):
                change = {new: (new != roles[used]) * RELABEL_COST for new in ROLES}
                steps += [((used + 1, new), change[new]) for new in FOLLOWS[last]]
                steps += [((used + 1, last), MERGE_COST + change[last])] if last else []
            for state, price in steps:
                cost[state] = min(cost.get(state, math.inf), c + price)
    return cost[(len(roles), LAST)]


def test_chat_repair_is_cheapest():
    for size in range(1, 6):
        for roles in product(ROLES, repeat=size):
            cost, steps = repair(list(roles))
            assert cost == _cheapest(roles)
            legal = [role for role, _, merged in steps if not merged]
            assert all(b in FOLLOWS[a] for a, b in zip([None, *legal], legal, strict=False)) and legal[-1] == LAST
            assert [turn for _, turn, _ in steps if turn is not None] == list(range(size))


def test_chats_with_odd_turns(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame(
        [(1, 0, "User ", "hi"), (1, 1, "user", "there"), (1, 2, None, None), (1, 2, None, None), (None, 5, "bot", "x")],
        "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: r for r in formatted_chats(turns).collect()}
    assert chats[1].roles == ["user", "assistant"] and "hi\nthere" in chats[1].chat
    assert chats[None].roles[-1] == "assistant"
    assert formatted_chats(turns.limit(0)).count() == 0


def test_chats_without_an_id_stay_apart(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "user", "b"), (7, 0, "user", "c")],
                                  "conv_id long, turn long, role string, text string")
    chats = formatted_chats(turns).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in chats) == [(0, 2), (0, 2), (7, 2)]


def _tree_score(train: list[bytes], text: bytes, depth: int) -> float:
    """Context-tree weighting by its recursive definition, for a few short texts."""
    counts: dict = {}
    pad = b"\xff" * depth

    def bits(byte: int):
        for k in range(8):
            yield (1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1

    for t in train:
        t = pad + t + b"\xff"
        for i in range(depth, len(t)):
            for node, bit in bits(t[i]):
                for d in range(depth + 1):
                    counts.setdefault((node, t[i - d:i]), [0, 0])[bit] += 1

    def own(c):
        return math.lgamma(c[0] + .5) + math.lgamma(c[1] + .5) - math.log(math.pi) - math.lgamma(sum(c) + 1)

    def weighted(node, context):
        if len(context) == depth:
            return own(counts[node, context])
        below = sum(weighted(node, c) for n, c in counts if n == node and len(c) == len(context) + 1
                    and c[1:] == context)
        return np.logaddexp(own(counts[node, context]), below) - math.log(2)

    def mixed(node, bit, context, rest):
        c = counts.get((node, context), [0, 0])
        here = (c[bit] + .5) / (sum(c) + 1)
        if not rest or (node, rest[-1:] + context) not in counts:
            return here
        stop = math.exp(own(c) - weighted(node, context) - math.log(2))
        return stop * here + (1 - stop) * mixed(node, bit, rest[-1:] + context, rest[:-1])

    t = pad + text + b"\xff"
    return sum(math.log10(mixed(node, bit, b"", t[i - depth:i])) for i in range(depth, len(t)) for node, bit in bits(t[i]))


def test_text_scores_match_the_definition(spark):
    from cohortlab.llm.context_trees import DEPTH

    texts = [(1, "the cat", True), (2, "The  hat\n", True), (3, "the bat", False), (4, None, False), (5, "é", True)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, use boolean")
    found = text_scores(docs, F.col("use")).toPandas().sort_values("doc_id")
    clean = [" ".join(WORD.findall((t or "").lower())).encode() for _, t, _ in texts]
    train = [c for c, (_, _, use) in zip(clean, texts, strict=True) if use]
    assert found.score.to_numpy() == pytest.approx([_tree_score(train, c, DEPTH) for c in clean], rel=1e-5)
    known = Counter(w for c in train for w in [*c.split(), None])
    total = sum(known.values())
    base = [sum(math.log10((known[w] + .1) / (total + .1 * (len(known) + 1))) for w in [*c.split(), None])
            for c in clean]
    assert found.base_score.to_numpy() == pytest.approx(base)
    assert found.n_known.tolist() == [sum(known[w] > 0 for w in [*c.split(), None]) for c in clean]


def test_text_scores_without_rows_or_training(spark):
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": [1], "text": ["ab"]}))
    assert text_scores(docs.limit(0), F.lit(True)).count() == 0
    assert text_scores(docs, F.lit(False)).first().score == pytest.approx(-24 * math.log10(2))
