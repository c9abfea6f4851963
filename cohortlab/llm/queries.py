"""Jobs of (spark, base_dir) that apply the training-data operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import languages, quality, toxicity
from cohortlab.llm.byte_pairs import BytePairCodec
from cohortlab.llm.chat import formatted_chats
from cohortlab.llm.context_trees import text_scores
from cohortlab.llm.divergence import source_divergence
from cohortlab.llm.embeddings import near_vectors
from cohortlab.llm.fingerprints import edited_likeness
from cohortlab.llm.learning import labelled_texts
from cohortlab.llm.merkle import manifest, row_digest
from cohortlab.llm.mixing import mixed
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.packing import packed_documents

#: Documents are split by the checksum of their id; one part of this many is held out of training.
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_QUALITY, TOXIC = 0.7, 0.3
#: Columns of the documents table that the quality model uses beside the text.
QUALITY_METADATA = ("n_chars",)
NEAR_PERCENT = 85
#: Chance of a document in the mix by its quality label, against 1 for one without a label.
GOOD_CHANCE, BAD_CHANCE = 2.0, 0.5
#: The tamper drill changes one row in this many.
TAMPERED = 7


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(folds: int = FOLDS, fold: int = HELD_OUT_FOLD) -> Column:
    """True for documents that no model learns from.  A missing id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the languages given for three quarters of them."""
    docs = _table(spark, base_dir, "documents")
    model = languages.fit_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), languages.language_of("text", model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    return quality.fit_quality(labelled_texts(docs, labels.where(~held_out()), "doc_id", "text", "quality",
                                              quality.TRAINING_ROWS, QUALITY_METADATA), QUALITY_METADATA)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of three quarters of them."""
    docs = _table(spark, base_dir, "documents")
    model = quality_model(docs, _table(spark, base_dir, "labels"))
    score = quality.quality_score("text", model, QUALITY_METADATA)
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of three quarters of them."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(labelled_texts(docs, labels.where(~held_out()), "doc_id", "text", "toxic",
                                                 toxicity.TRAINING_ROWS))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its token ids and of the text decoded from them."""
    codec = BytePairCodec(spark, _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    ids = _table(spark, base_dir, "documents").select("doc_id", codec.encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more."""
    return near_duplicates(_table(spark, base_dir, "documents"), percent=NEAR_PERCENT)


def chat_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as one rendered chat with legal turns."""
    return formatted_chats(_table(spark, base_dir, "conversations"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors of equal label with a cosine of 0.93 or more."""
    return near_vectors(_table(spark, base_dir, "embeddings"), cosine=0.93)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited copy and of the next document."""
    return edited_likeness(_table(spark, base_dir, "documents"))


def document_packing(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    return packed_pieces(_table(spark, base_dir, "documents"), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids (little-endian, 4 bytes each) in place of the ids."""

    pieces = packed_documents(docs, _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from nine tenths of them, beside that of a word-count model."""
    scores = text_scores(_table(spark, base_dir, "documents"), trained=~held_out(10, 0))
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle manifest of the documents, tried out on every seventh row with a changed length.

    A row is verified if the version made by its leaf still ends in the
    original root: all do but those that were tampered with.
    """
    docs = _table(spark, base_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    length = F.col("n_chars") + F.when(tampered, 1).otherwise(0)
    tree = manifest(docs, "doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text"),
                    row_digest("doc_id", "source", "lang", length, "text"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.element_at("copied", -1)
    return tree.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document; those labelled as good come first."""
    chance = F.when(F.col("quality") == 1, GOOD_CHANCE).when(F.col("quality") == 0, BAD_CHANCE)
    weights = _table(spark, base_dir, "labels").select("doc_id", chance.alias("weight"))
    return mixed(_table(spark, base_dir, "documents"), weights=weights).select(
        "doc_id", "size", "source_size", "target", "taken", "epochs")


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms by which each source stands out."""
    return source_divergence(_table(spark, base_dir, "documents"))
