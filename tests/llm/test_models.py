"""Language, quality and toxicity models on small made-up texts and on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortlab.llm import languages, quality, queries, toxicity
from cohortlab.llm.learning import labelled_texts

# Made up for these tests.
SENTENCES = {
    "en": "the weather was fine and they walked with their friends through the old town",
    "de": "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt",
    "fr": "le temps était beau et ils marchaient avec leurs amis dans la vieille ville",
    "es": "el tiempo era bueno y caminaban con sus amigos por la ciudad vieja",
}


def _mixed(sentence: str, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).permutation(sentence.split())[:9])


def test_language_families_and_odd_texts(spark):
    rows = [(_mixed(s, i), lang) for lang, s in SENTENCES.items() for i in range(12)] + [(None, "en"), ("text", None)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {"germanic", "romance"}
    texts = [_mixed(s, 99) for s in SENTENCES.values()] + [None, "", "12 345 !", SENTENCES["de"] * 20_000]
    names, scores = model.predict(pa.array(texts, pa.string()))
    assert names.tolist() == ["en", "de", "fr", "es", "und", "und", "und", "de"]
    assert ((scores >= 0) & (scores <= 1)).all()


def test_clear_texts_pass_whatever_the_number_of_languages(spark):
    sentences = SENTENCES | {
        "it": "il tempo era bello e camminavano con i loro amici per la vecchia città",
        "pt": "o tempo estava bom e eles caminhavam com os seus amigos pela cidade velha",
        "fi": "sää oli kaunis ja he kävelivät ystäviensä kanssa vanhan kaupungin läpi",
        "hu": "az idő szép volt és a barátaikkal sétáltak át a régi városon",
        "tr": "hava güzeldi ve arkadaşlarıyla birlikte eski şehirde yürüdüler",
        "pl": "pogoda była ładna i szli ze swoimi przyjaciółmi przez stare miasto"}
    rows = [(i, _mixed(s, i), lang) for lang, s in sentences.items() for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.groupBy("lang").count().where("count = 16").count() == len(sentences)


def test_rare_language_is_learnt(spark):
    rows = [(_mixed(SENTENCES["en"], i), "en") for i in range(3000)]
    rows += [(_mixed(SENTENCES["fr"], i), "fr") for i in range(10)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"), most_rows=50)
    assert model.predict(pa.array([SENTENCES["fr"], SENTENCES["en"]]))[0].tolist() == ["fr", "en"]


def test_language_without_training_rows(spark):
    model = languages.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert model.predict(pa.array(["some text"]))[0].tolist() == ["und"]


def test_language_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97


@pytest.mark.parametrize("job, label, least", [(queries.document_quality, "quality", 0.95),
                                               (queries.document_toxicity, "toxic", 0.9)])
def test_scores_of_held_out_documents(spark, sf001, job, label, least):
    result = job(spark, sf001)
    assert result.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = result.where("held_out").join(labels, "doc_id").toPandas()
    assert found.score.between(0, 1).all()
    assert (found.predicted == found[label]).mean() >= least


def test_quality_uses_metadata(spark, scratch_dir):
    """Made-up documents of one text, which only their metadata tells apart."""
    docs = spark.range(200).selectExpr("id as doc_id", "'same text' as text", "if(id % 2 = 0, 10, 10000) as n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) as quality").write.parquet(f"{scratch_dir}/labels.parquet")
    scores = {r.doc_id % 2: r.score for r in queries.document_quality(spark, scratch_dir).collect()}
    assert scores[1] - scores[0] > 0.3


def test_factorisation_identity():
    """The linear-time pair term equals the sum over all pairs."""
    rng = np.random.default_rng(1)
    value, factors = rng.normal(size=6), rng.normal(size=(3, 6))
    rows = quality.Rows(np.arange(6), value, np.array([0, 6]))
    model = quality.FactorisationMachine(np.zeros(6), factors, 0.0)
    pairs = sum(factors[:, i] @ factors[:, j] * value[i] * value[j] for i in range(6) for j in range(i))
    assert model.margin(rows)[0] == pytest.approx(pairs)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 5), (2, "", float("nan"), 5), (3, "a b " * 200_000, 1e300, 5)],
                                 "doc_id long, text string, size double, score int")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1), (3, 1), (None, 1)], "doc_id long, quality int")
    sample = labelled_texts(docs, labels, "doc_id", "text", "quality", 100, extra=("size",))
    assert sample.count() == 2
    model = quality.fit_quality(sample, ("size",))
    scores = [r[0] for r in docs.select(quality.quality_score("text", model, ("size",))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    empty = quality.fit_quality(sample.limit(0), ("size",))
    assert docs.select(quality.quality_score("text", empty, ("size",))).first()[0] == pytest.approx(0.5, abs=0.2)


def test_toxicity_ignores_who_is_mentioned(spark):
    """Made-up texts in which insults mostly go to one group; a neutral mention must stay neutral."""
    fill = SENTENCES["en"].split()
    rows = []
    for i in range(300):
        words = list(np.random.default_rng(i).permutation(fill)[:5])
        rows.append((" ".join([*words, "muslim", *(["awful"] if i % 2 else [])]), 1) if i % 3 == 0 else
                    (" ".join([*words, "christian"] if i % 3 == 1 else words), 0))
    data = spark.createDataFrame(rows, "text string, label int")
    neutral = pa.array(["they walked with a muslim friend", "they walked with a christian friend"])
    plain = toxicity.fit_toxicity(data, fairness=0.0).score(neutral)
    fair = toxicity.fit_toxicity(data, fairness=10.0).score(neutral)
    assert abs(fair[0] - fair[1]) < 0.3 * abs(plain[0] - plain[1])


def test_toxicity_of_odd_texts(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert model.score(pa.array([None, "", "word"], pa.string())) == pytest.approx([0.5, 0.5, 0.5])
