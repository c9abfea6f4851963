"""The corpus pipeline, stage by stage and as a whole, on made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from cohortlab.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, score double"
WORDS = {"en": "the house and garden were quiet this morning because nobody had come home yet with bread",
         "de": "das haus und der garten waren heute morgen ruhig weil noch niemand mit brot heimgekommen war"}


def _documents(count: int) -> list[tuple]:
    """Good texts have long sentences, bad ones repeat one word; every tenth text has a copy."""
    rng, rows = random.Random(11), []
    for i in range(count):
        lang = rng.choice(["en", "de"])
        text = " ".join(rng.choices(WORDS[lang].split(), k=60)) if i % 4 else "buy " * 60
        rows.append((i, text, lang, "web", len(text), 5, 0.5))
        if i % 10 == 1:
            rows.append((count + i, text, lang, "web", len(text), 5, 0.5))
    return [*rows, (3 * count, None, "en", "web", None, 5, None), (3 * count + 1, "", None, None, 0, None, 0.5)]


def test_whole_run(spark, scratch_dir):
    rows = _documents(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    good = F.when(F.col("text").startswith("buy"), 0).otherwise(1)
    docs.where("doc_id % 2 = 0 or doc_id > 600").select("doc_id", good.alias("quality"), F.lit(0).alias("toxic")) \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch_dir).cache()
        assert kept.columns == docs.columns, name
        assert kept.subtract(docs).count() == 0, name
        assert kept.count() < before.count(), name
    left = {r.doc_id for r in kept.collect()}
    clean = {r[0] for r in rows if r[1] and not r[1].startswith("buy") and r[0] < 600}
    assert left <= clean
    assert len(left) > 0.97 * len(clean)
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == left


def test_one_copy_stays_however_rows_are_numbered(spark, scratch_dir):
    texts = [f"{i} " + " ".join(f"{i}w{j}" for j in range(30)) for i in range(300)] * 2
    path = f"{scratch_dir}/copies"
    spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(16).write.parquet(path)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(path), scratch_dir)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        assert sorted(r.text for r in kept.collect()) == sorted(texts[:300])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_repeated_rows_are_compared_once(spark):
    """Two similar texts with a thousand copies each, under one id and without one."""
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"])]
    for doc_id in (1, None):
        docs = spark.range(2000).select(F.lit(doc_id).cast("long").alias("doc_id"),
                                        F.when(F.col("id") % 2 == 0, texts[0]).otherwise(texts[1]).alias("text"))
        found = near_duplicates(docs).groupBy("component_id").count().collect()
        assert [(r.component_id, r["count"]) for r in found] == [(doc_id, 2000)]
