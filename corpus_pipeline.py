"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, base_dir) and sees only what the
stage before it kept.  ``run`` writes each stage's result to shared storage and
reads it back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import languages, quality, queries
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.storage import hinted, unused_name, written

#: Below this certainty a text's language counts as unknown.
LEAST_LANGUAGE_SCORE = 0.4
NEAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters or a clear language; a null text has none."""
    model = languages.fit_languages(docs.where(~queries.held_out()))
    name = unused_name(docs, "language")
    found = docs.withColumn(name, languages.language_of("text", model))
    return (found.where(F.col(f"{name}.lang") != languages.UNDETERMINED)
            .where(F.col(f"{name}.score") >= LEAST_LANGUAGE_SCORE).select(*docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels table, scores below its threshold."""
    model = queries.quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    name = unused_name(docs, "score")
    return (docs.withColumn(name, quality.quality_score("text", model, queries.QUALITY_METADATA))
            .where(F.col(name) >= queries.GOOD_QUALITY).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the first row.

    Rows are told apart by their place in the stage's input, so repeated rows,
    shared ids and missing ids are handled like any others.  The numbered rows
    are written once: numbered again, after an executor was lost say, a row
    could get another number.
    """
    row = unused_name(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    copies = written(near_duplicates(rows, id_col=row, percent=NEAR_PERCENT).where("not kept").select(row),
                     "near-duplicate-rows")
    return rows.join(hinted(copies), row, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of 1024-token training sequences that hold each document once."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
