import zlib
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from farelake.llm.queries import predicted_languages
from farelake.llm.tables import read_corpus_table
from farelake.operators.frames import local_rows
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows

# Synthetic languages. Languages in the same family share most of their syllables.
ROMANCE = "la ra co de mi to sa ne".split()
GERMANIC = "en er st ge be un ch ik".split()
SYLLABLES = {
    "es": [*ROMANCE, "ción", "ll"],
    "pt": [*ROMANCE, "ção", "lh"],
    "it": [*ROMANCE, "zione", "gli"],
    "de": [*GERMANIC, "sch", "ü"],
    "nl": [*GERMANIC, "ij", "oo"],
    "el": "κα το μη σου λε".split(),
}


def make_language_text(lang, n_words, rng):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return local_rows(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def lessons():
    rng = Random(1)
    rows = [
        (lang, make_language_text(lang, 40, rng))
        for lang in SYLLABLES
        for _ in range(900 if lang == "es" else 60)
    ]
    return [*rows, (None, "unlabelled"), ("xx", None), ("xx", "123")]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return fit_language_model(
        with_conflicting_columns(make_labelled_df(spark, lessons)),
        rows_per_language=100,
    )


def test_trains_classifiers_between_families_and_within_each_family(model):
    assert {
        family: (classifier.classes, len(classifier.machines))
        for family, classifier in model.languages.items()
    } == {
        "germanic": (["de", "nl"], 1),
        "only el": (["el"], 0),
        "romance": (["es", "it", "pt"], 3),
    }
    assert len(model.families.machines) == 3


@pytest.mark.parametrize(("words", "accuracy"), [(8, 0.9), (60, 0.99)])
def test_distinguishes_related_languages_in_unseen_texts(model, words, accuracy):
    rng, labels = Random(2), list(SYLLABLES) * 100
    predictions, scores = model.predict(
        pa.array([make_language_text(lang, words, rng).upper() for lang in labels])
    )
    assert sum(map(str.__eq__, predictions.to_pylist(), labels)) >= accuracy * len(
        labels
    )
    assert ((0 <= scores) & (scores <= 1)).all()


def test_batch_scores_match_single_row_scores(model):
    texts = ["a", "laco", "ü", "enij oo", "κα"]
    single_row_scores = [model.predict(pa.array([text]))[1][0] for text in texts]
    assert model.predict(pa.array(texts))[1].tolist() == pytest.approx(
        single_row_scores, abs=1e-12
    )


def test_training_is_invariant_to_row_order_and_duplicates(spark, lessons, model):
    retrained_model = fit_language_model(
        make_labelled_df(spark, lessons[::-1] + lessons[:1] * 500).repartition(5),
        rows_per_language=100,
    )
    texts = pa.array(["la ra", "en ik"])
    assert (
        retrained_model.predict(texts)[1].tolist() == model.predict(texts)[1].tolist()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = Random(3)
    german_text = make_language_text("de", 50, rng)
    long_text = f"{make_language_text('de', 20_000, rng)} {make_language_text('pt', 200_000, rng)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 %€ 😀"),
        (4, german_text),
        (4, german_text),
        (5, long_text),
        (None, german_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions_df = identify_languages(docs, model, keep=docs.columns)
    assert sorted(predictions_df.columns) == sorted(docs.columns)
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", F.round("score"))
    ) == [
        *[
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "de", 1),
            (4, "de", 1),
            (5, "pt", 1),
            (None, "de", 1),
        ]
    ]
    filtered_df = filter_by_language_score(
        docs.unionByName(documents(spark, [(6, "日本語")]), allowMissingColumns=True),
        model,
        0.9,
    )
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted_rows(filtered_df, "doc_id", "text") == rows[3:]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_handles_empty_and_single_language_training_data(spark):
    docs = documents(spark, [(1, "words"), (2, "2")])
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_sorted_rows(identify_languages(docs, empty_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(filter_by_language_score(docs, empty_model)) == [
        (1, "words")
    ]
    single_language_model = fit_language_model(make_labelled_df(spark, [("en", "a")]))
    assert collect_sorted_rows(identify_languages(docs, single_language_model)) == [
        (1, "en", 1),
        (2, "und", 0),
    ]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(
            spark.range(5000).selectExpr("string(id) AS lang", "'text' AS text")
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_corpus_table(spark, data_folder("sf0.01"), "documents")
    labels = {
        doc_id: lang
        for doc_id, lang in collect_sorted_rows(docs, "doc_id", "lang")
        if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    masked_lang = F.when(F.col("doc_id").isin(*labels), "xx").otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = dict(
        collect_sorted_rows(
            predicted_languages(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert predictions.keys() == labels.keys() and len(
        predictions.items() & labels.items()
    ) >= 0.99 * len(labels)
